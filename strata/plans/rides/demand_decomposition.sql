-- Additive decomposition of hourly demand with a daily period.
WITH c AS (SELECT date_trunc('hour', calc_created) AS ts, COUNT(*) AS num_orders
           FROM (SELECT DISTINCT * FROM rides) GROUP BY 1),
g AS (SELECT UNNEST(generate_series(MIN(ts), MAX(ts), INTERVAL 1 HOUR)) AS ts FROM c),
s AS (SELECT g.ts, COALESCE(num_orders, 0)::DOUBLE AS value,
             row_number() OVER (ORDER BY g.ts) - 1 AS pos FROM g LEFT JOIN c USING (ts)),
t AS (SELECT ts, value, pos,
             CASE WHEN LAG(value, 12) OVER w IS NOT NULL AND LEAD(value, 12) OVER w IS NOT NULL
                  THEN (SUM(value) OVER (ORDER BY ts ROWS BETWEEN 11 PRECEDING AND 11 FOLLOWING)
                        + 0.5 * (LAG(value, 12) OVER w + LEAD(value, 12) OVER w)) / 24 END AS trend
      FROM s WINDOW w AS (ORDER BY ts)),
p AS (SELECT pos % 24 AS phase, AVG(value - trend) AS m FROM t GROUP BY 1),
ps AS (SELECT phase, m - AVG(m) OVER () AS seasonal FROM p)
SELECT ts, value, trend, seasonal, value - trend - seasonal AS residual
FROM t JOIN ps ON ps.phase = t.pos % 24
