-- Active users per (product, start date, activity date) for cohorts starting in [first, last].
WITH ev AS (SELECT 'feed' AS product, user_id, CAST(time AS DATE) AS d FROM feed_actions
            UNION ALL
            SELECT 'messenger', user_id, CAST(time AS DATE) FROM message_actions),
starts AS (SELECT product, user_id, MIN(d) AS start_date FROM ev GROUP BY 1, 2),
cohort AS (SELECT * FROM starts WHERE start_date BETWEEN DATE '$first' AND DATE '$last'),
act AS (SELECT DISTINCT product, user_id, d FROM ev WHERE d BETWEEN DATE '$first' AND DATE '$last')
SELECT c.product, c.start_date, a.d AS event_date, COUNT(*) AS active_users
FROM cohort c JOIN act a ON a.product = c.product AND a.user_id = c.user_id AND a.d >= c.start_date
GROUP BY 1, 2, 3
