-- Churn count and rate by tariff and by city, with shares.
WITH s AS (SELECT tariff, trim(city) AS city, churn_date IS NOT NULL AS churned FROM subscribers),
l AS (SELECT 'tariff' AS dimension, tariff AS value, churned FROM s
      UNION ALL SELECT 'city', city, churned FROM s),
t AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE churned) AS c FROM s)
SELECT dimension, value, COUNT(*) AS users, COUNT(*) FILTER (WHERE churned) AS churned,
       (COUNT(*) FILTER (WHERE churned))::DOUBLE / COUNT(*) AS rate,
       CASE WHEN MAX(t.c) = 0 THEN NULL ELSE (COUNT(*) FILTER (WHERE churned))::DOUBLE / MAX(t.c) END AS share_of_churned,
       COUNT(*)::DOUBLE / MAX(t.n) AS share_of_users
FROM l, t GROUP BY dimension, value
