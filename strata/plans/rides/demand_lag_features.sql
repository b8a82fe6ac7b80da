-- Next-hour demand features: calendar parts, 32 lags and the mean of the previous 32 hours.
WITH c AS (SELECT date_trunc('hour', calc_created) AS ts, COUNT(*) AS num_orders
           FROM (SELECT DISTINCT * FROM rides) GROUP BY 1),
g AS (SELECT UNNEST(generate_series(MIN(ts), MAX(ts), INTERVAL 1 HOUR)) AS ts FROM c),
s AS (SELECT g.ts, COALESCE(num_orders, 0) AS num_orders FROM g LEFT JOIN c USING (ts)),
f AS (SELECT ts, num_orders, month(ts)::INT AS month, day(ts)::INT AS day, (isodow(ts) - 1)::INT AS dayofweek,
       hour(ts)::INT AS hour,
       LAG(num_orders, 1) OVER w AS lag_1,
       LAG(num_orders, 2) OVER w AS lag_2,
       LAG(num_orders, 3) OVER w AS lag_3,
       LAG(num_orders, 4) OVER w AS lag_4,
       LAG(num_orders, 5) OVER w AS lag_5,
       LAG(num_orders, 6) OVER w AS lag_6,
       LAG(num_orders, 7) OVER w AS lag_7,
       LAG(num_orders, 8) OVER w AS lag_8,
       LAG(num_orders, 9) OVER w AS lag_9,
       LAG(num_orders, 10) OVER w AS lag_10,
       LAG(num_orders, 11) OVER w AS lag_11,
       LAG(num_orders, 12) OVER w AS lag_12,
       LAG(num_orders, 13) OVER w AS lag_13,
       LAG(num_orders, 14) OVER w AS lag_14,
       LAG(num_orders, 15) OVER w AS lag_15,
       LAG(num_orders, 16) OVER w AS lag_16,
       LAG(num_orders, 17) OVER w AS lag_17,
       LAG(num_orders, 18) OVER w AS lag_18,
       LAG(num_orders, 19) OVER w AS lag_19,
       LAG(num_orders, 20) OVER w AS lag_20,
       LAG(num_orders, 21) OVER w AS lag_21,
       LAG(num_orders, 22) OVER w AS lag_22,
       LAG(num_orders, 23) OVER w AS lag_23,
       LAG(num_orders, 24) OVER w AS lag_24,
       LAG(num_orders, 25) OVER w AS lag_25,
       LAG(num_orders, 26) OVER w AS lag_26,
       LAG(num_orders, 27) OVER w AS lag_27,
       LAG(num_orders, 28) OVER w AS lag_28,
       LAG(num_orders, 29) OVER w AS lag_29,
       LAG(num_orders, 30) OVER w AS lag_30,
       LAG(num_orders, 31) OVER w AS lag_31,
       LAG(num_orders, 32) OVER w AS lag_32,
       AVG(num_orders) OVER (ORDER BY ts ROWS BETWEEN 32 PRECEDING AND 1 PRECEDING) AS rolling_mean,
       row_number() OVER (ORDER BY ts) AS pos
      FROM s WINDOW w AS (ORDER BY ts))
SELECT * EXCLUDE (pos) FROM f WHERE pos > 32
