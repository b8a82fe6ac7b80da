-- Least-squares line of likes on views across users, per first source.
WITH u AS (SELECT user_id, COUNT(*) FILTER (WHERE action = 'view') AS views,
                  COUNT(*) FILTER (WHERE action = 'like') AS likes,
                  arg_min(source, struct_pack(t := time, s := source)) AS source
           FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY user_id)
SELECT source, COUNT(*) AS users, regr_slope(likes, views) AS slope,
       regr_intercept(likes, views) AS intercept, regr_r2(likes, views) AS r2
FROM u GROUP BY source
