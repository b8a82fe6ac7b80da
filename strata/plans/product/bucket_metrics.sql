-- Measures per closed 15-minute bucket in [start, end).
WITH f AS (SELECT DISTINCT * FROM feed_actions
           WHERE time >= TIMESTAMP '$start' AND time < TIMESTAMP '$end'),
m AS (SELECT DISTINCT * FROM message_actions
      WHERE time >= TIMESTAMP '$start' AND time < TIMESTAMP '$end'),
fa AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS feed_users,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes
       FROM f GROUP BY 1),
ma AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS messenger_users,
              COUNT(*) AS messages
       FROM m GROUP BY 1),
j AS (SELECT COALESCE(fa.ts, ma.ts) AS ts, COALESCE(feed_users, 0) AS feed_users,
             COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
             COALESCE(messenger_users, 0) AS messenger_users, COALESCE(messages, 0) AS messages
      FROM fa FULL JOIN ma ON fa.ts = ma.ts)
SELECT ts, strftime(ts, '%H:%M') AS hm, feed_users, views, likes,
       CASE WHEN views = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
       messenger_users, messages
FROM j
