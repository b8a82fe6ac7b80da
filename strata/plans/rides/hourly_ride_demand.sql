-- Ride tries per hour on a dense hourly grid.
WITH c AS (SELECT date_trunc('hour', calc_created) AS ts, COUNT(*) AS num_orders
           FROM (SELECT DISTINCT * FROM rides) GROUP BY 1),
g AS (SELECT UNNEST(generate_series(MIN(ts), MAX(ts), INTERVAL 1 HOUR)) AS ts FROM c)
SELECT g.ts, COALESCE(num_orders, 0) AS num_orders FROM g LEFT JOIN c USING (ts)
