-- Messages and distinct peers sent and received per user on one day.
WITH m AS (SELECT DISTINCT * FROM message_actions WHERE CAST(time AS DATE) = DATE '$day'),
s AS (SELECT user_id, COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1),
r AS (SELECT receiver_id AS user_id, COUNT(*) AS messages_received, COUNT(DISTINCT user_id) AS users_received
      FROM m GROUP BY 1)
SELECT COALESCE(s.user_id, r.user_id) AS user_id, DATE '$day' AS event_date,
       COALESCE(messages_sent, 0) AS messages_sent, COALESCE(users_sent, 0) AS users_sent,
       COALESCE(messages_received, 0) AS messages_received, COALESCE(users_received, 0) AS users_received
FROM s FULL JOIN r ON s.user_id = r.user_id
