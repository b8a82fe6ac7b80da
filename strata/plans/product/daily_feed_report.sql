-- Feed DAU, views, likes and ctr for the seven days before the run date.
SELECT CAST(time AS DATE) AS event_date, COUNT(DISTINCT user_id) AS dau,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE / COUNT(*) FILTER (WHERE action = 'view') END AS ctr
FROM (SELECT DISTINCT * FROM feed_actions
      WHERE time >= TIMESTAMP '$first' AND time < TIMESTAMP '$end')
GROUP BY 1
