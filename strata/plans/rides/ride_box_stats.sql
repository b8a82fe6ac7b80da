-- Box-plot statistics of metered price per region flag and GPS quality.
WITH d AS (SELECT DISTINCT * FROM rides),
q AS (SELECT eu_indicator, gps_confidence, COUNT(metered_price) AS n,
             quantile_cont(metered_price, 0.25) AS q1, quantile_cont(metered_price, 0.5) AS median,
             quantile_cont(metered_price, 0.75) AS q3
      FROM d GROUP BY 1, 2)
SELECT q.eu_indicator, q.gps_confidence, n, q1, median, q3,
       MIN(metered_price) FILTER (WHERE metered_price >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(metered_price) FILTER (WHERE metered_price <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE metered_price < q1 - 1.5 * (q3 - q1) OR metered_price > q3 + 1.5 * (q3 - q1)) AS outliers
FROM d JOIN q USING (eu_indicator, gps_confidence)
GROUP BY q.eu_indicator, q.gps_confidence, n, q1, median, q3
