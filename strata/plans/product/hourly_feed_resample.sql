-- Views and likes per hour on a dense hourly grid.
WITH c AS (SELECT date_trunc('hour', time) AS ts,
                  COUNT(*) FILTER (WHERE action = 'view') AS views,
                  COUNT(*) FILTER (WHERE action = 'like') AS likes
           FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1),
g AS (SELECT UNNEST(generate_series(MIN(ts), MAX(ts), INTERVAL 1 HOUR)) AS ts FROM c)
SELECT g.ts, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes
FROM g LEFT JOIN c ON c.ts = g.ts
