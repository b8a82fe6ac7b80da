-- Users per date only in the feed, only sending messages, or both.
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM feed_actions
           WHERE time >= TIMESTAMP '$first' AND time < TIMESTAMP '$end'),
m AS (SELECT DISTINCT CAST(time AS DATE) AS d, user_id FROM message_actions
      WHERE time >= TIMESTAMP '$first' AND time < TIMESTAMP '$end')
SELECT COALESCE(f.d, m.d) AS event_date,
       COUNT(*) FILTER (WHERE m.user_id IS NULL) AS feed_only,
       COUNT(*) FILTER (WHERE f.user_id IS NULL) AS messenger_only,
       COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND m.user_id IS NOT NULL) AS "both"
FROM f FULL JOIN m ON f.d = m.d AND f.user_id = m.user_id
GROUP BY 1
