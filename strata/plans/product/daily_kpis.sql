-- Per-date feed and messenger KPIs for the days [first, end).
WITH f AS (SELECT DISTINCT * FROM feed_actions
           WHERE time >= TIMESTAMP '$first' AND time < TIMESTAMP '$end'),
m AS (SELECT DISTINCT * FROM message_actions
      WHERE time >= TIMESTAMP '$first' AND time < TIMESTAMP '$end'),
fa AS (SELECT CAST(time AS DATE) AS event_date, COUNT(DISTINCT user_id) AS feed_users,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes
       FROM f GROUP BY 1),
ma AS (SELECT CAST(time AS DATE) AS event_date, COUNT(DISTINCT user_id) AS messenger_users,
              COUNT(*) AS messages
       FROM m GROUP BY 1)
SELECT COALESCE(fa.event_date, ma.event_date) AS event_date,
       COALESCE(feed_users, 0) AS feed_users, COALESCE(views, 0) AS views,
       COALESCE(likes, 0) AS likes,
       CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
       COALESCE(messenger_users, 0) AS messenger_users, COALESCE(messages, 0) AS messages
FROM fa FULL JOIN ma ON fa.event_date = ma.event_date
