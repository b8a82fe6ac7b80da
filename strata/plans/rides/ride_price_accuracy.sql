-- Rides, misses and miss share per value of each dimension.
WITH d AS (SELECT DISTINCT * FROM rides),
c AS (SELECT CASE WHEN upfront_price >= 0.8 * metered_price AND upfront_price <= 1.2 * metered_price
                  THEN 0 ELSE 1 END AS pc,
             CAST(isodow(calc_created) - 1 AS VARCHAR) AS weekday, CAST(hour(calc_created) AS VARCHAR) AS hour,
             CAST(greatest(1, ceil(predicted_distance / 5000.0))::BIGINT AS VARCHAR) AS distance_bin,
             CAST(greatest(1, ceil(predicted_duration / 500.0))::BIGINT AS VARCHAR) AS duration_bin,
             CAST(gps_confidence AS VARCHAR) AS gps_confidence, CAST(eu_indicator AS VARCHAR) AS eu_indicator,
             entered_by
      FROM d),
l AS (FROM c UNPIVOT INCLUDE NULLS (value FOR dimension IN
        (weekday, hour, distance_bin, duration_bin, gps_confidence, eu_indicator, entered_by)))
SELECT dimension, value, COUNT(*) AS rides, SUM(pc)::BIGINT AS outside, SUM(pc)::DOUBLE / COUNT(*) AS share
FROM l GROUP BY dimension, value
