-- Mean, sample variance and deviation of monthly usage per tariff.
WITH c AS (SELECT user_id, date_trunc('month', call_date) AS month, SUM(ceil(duration))::BIGINT AS minutes
           FROM calls GROUP BY 1, 2),
m AS (SELECT user_id, date_trunc('month', message_date) AS month, COUNT(*) AS messages FROM messages GROUP BY 1, 2),
s AS (SELECT user_id, date_trunc('month', session_date) AS month,
             ceil(SUM(mb_used::DECIMAL(18, 2)))::BIGINT AS mb_used FROM sessions GROUP BY 1, 2),
k AS (SELECT user_id, month FROM c UNION SELECT user_id, month FROM m UNION SELECT user_id, month FROM s),
u AS (SELECT sub.tariff, COALESCE(minutes, 0)::DOUBLE AS minutes, COALESCE(messages, 0)::DOUBLE AS messages,
             COALESCE(mb_used, 0)::DOUBLE AS mb_used
      FROM k LEFT JOIN c USING (user_id, month) LEFT JOIN m USING (user_id, month) LEFT JOIN s USING (user_id, month)
      JOIN subscribers sub ON sub.user_id = k.user_id),
l AS (FROM u UNPIVOT (x FOR measure IN (minutes, messages, mb_used)))
SELECT tariff, measure, COUNT(x) AS n, AVG(x) AS mean,
       CASE WHEN COUNT(x) >= 2 THEN var_samp(x) END AS variance,
       CASE WHEN COUNT(x) >= 2 THEN stddev_samp(x) END AS std
FROM l GROUP BY tariff, measure
