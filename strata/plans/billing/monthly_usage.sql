-- Calls, billed minutes, messages and megabytes per user and month.
WITH c AS (SELECT user_id, date_trunc('month', call_date) AS month, COUNT(*) AS calls,
                  SUM(ceil(duration))::BIGINT AS minutes FROM calls GROUP BY 1, 2),
m AS (SELECT user_id, date_trunc('month', message_date) AS month, COUNT(*) AS messages FROM messages GROUP BY 1, 2),
s AS (SELECT user_id, date_trunc('month', session_date) AS month,
             ceil(SUM(mb_used::DECIMAL(18, 2)))::BIGINT AS mb_used FROM sessions GROUP BY 1, 2),
k AS (SELECT user_id, month FROM c UNION SELECT user_id, month FROM m UNION SELECT user_id, month FROM s)
SELECT k.user_id, CAST(k.month AS DATE) AS month, COALESCE(calls, 0) AS calls, COALESCE(minutes, 0) AS minutes,
       COALESCE(messages, 0) AS messages, COALESCE(mb_used, 0) AS mb_used
FROM k LEFT JOIN c USING (user_id, month) LEFT JOIN m USING (user_id, month) LEFT JOIN s USING (user_id, month)
