-- Months from first to last month with usage, per tariff.
WITH k AS (SELECT user_id, date_trunc('month', call_date) AS month FROM calls
           UNION SELECT user_id, date_trunc('month', message_date) FROM messages
           UNION SELECT user_id, date_trunc('month', session_date) FROM sessions),
u AS (SELECT user_id, date_diff('month', MIN(month), MAX(month)) + 1 AS months FROM k GROUP BY user_id)
SELECT s.tariff, COUNT(*) AS users, AVG(months) AS mean_months, quantile_cont(months, 0.5) AS median_months,
       MAX(months) AS max_months
FROM u JOIN subscribers s USING (user_id) GROUP BY s.tariff
