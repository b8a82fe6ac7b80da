-- Quantiles of views per active user, day and os.
WITH d AS (SELECT user_id, CAST(time AS DATE) AS event_date,
                  CASE WHEN lower(trim(os)) = 'android' THEN 'Android'
                       WHEN lower(trim(os)) = 'ios' THEN 'iOS' ELSE trim(os) END AS os,
                  COUNT(*) FILTER (WHERE action = 'view') AS v
           FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1, 2, 3)
SELECT os, COUNT(*) AS n,
       quantile_cont(v, 0.10) AS q10, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.50) AS q50,
       quantile_cont(v, 0.75) AS q75, quantile_cont(v, 0.90) AS q90, AVG(v) AS mean
FROM d GROUP BY os
