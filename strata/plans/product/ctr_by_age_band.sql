-- Users, views, likes and ctr by age band and gender.
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 25 THEN '18-24'
            WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 60 THEN '45-59'
            ELSE '60+' END AS age_band,
       COALESCE(gender, 'unknown') AS gender,
       COUNT(DISTINCT user_id) AS users,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE / COUNT(*) FILTER (WHERE action = 'view') END AS ctr
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY 1, 2
