-- Exact repeat rows of both event logs.
WITH fc AS (SELECT COUNT(*) AS c FROM feed_actions GROUP BY user_id, post_id, action, time, age, gender, os, source, city, country, exp_group),
mc AS (SELECT COUNT(*) AS c FROM message_actions GROUP BY user_id, receiver_id, time, age, gender, os, source, city, country, exp_group)
SELECT 'feed_actions' AS table_name, SUM(c)::BIGINT AS total_rows, COUNT(*) AS distinct_rows,
       SUM(c)::BIGINT - COUNT(*) AS surplus_rows, COUNT(*) FILTER (WHERE c > 1) AS repeated_rows,
       MAX(c) AS max_copies FROM fc
UNION ALL
SELECT 'message_actions', SUM(c)::BIGINT, COUNT(*), SUM(c)::BIGINT - COUNT(*),
       COUNT(*) FILTER (WHERE c > 1), MAX(c) FROM mc
