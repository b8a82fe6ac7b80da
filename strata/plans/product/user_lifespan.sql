-- Lifespan and active days of feed users, by the source of their earliest row.
WITH u AS (SELECT user_id,
                  date_diff('day', MIN(CAST(time AS DATE)), MAX(CAST(time AS DATE))) + 1 AS lifespan,
                  COUNT(DISTINCT CAST(time AS DATE)) AS active_days,
                  arg_min(source, struct_pack(t := time, s := source)) AS source
           FROM feed_actions GROUP BY user_id)
SELECT source, COUNT(*) AS users, AVG(lifespan) AS mean_lifespan,
       quantile_cont(lifespan, 0.5) AS median_lifespan, AVG(active_days) AS mean_active_days
FROM u GROUP BY source
