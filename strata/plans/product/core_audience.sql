-- Active, core (first seen at least $tenure days before) and new feed users per date.
WITH fs AS (SELECT user_id, MIN(CAST(time AS DATE)) AS first_date FROM feed_actions GROUP BY 1),
ud AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS event_date FROM feed_actions
       WHERE time >= TIMESTAMP '$first' AND time < TIMESTAMP '$end')
SELECT event_date, COUNT(*) AS active_users,
       COUNT(*) FILTER (WHERE first_date <= event_date - INTERVAL $tenure DAY) AS core_users,
       COUNT(*) FILTER (WHERE first_date = event_date) AS new_users
FROM ud JOIN fs USING (user_id)
GROUP BY event_date
