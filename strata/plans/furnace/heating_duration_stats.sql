-- Heating durations and powers per batch heat count.
WITH r AS (SELECT *, COUNT(*) OVER (PARTITION BY key) AS heat_count,
                  date_diff('microsecond', heat_start, heat_end) / 1e6 AS seconds FROM arc_readings)
SELECT heat_count, COUNT(DISTINCT key) AS batches, AVG(seconds) AS mean_seconds, MIN(seconds) AS min_seconds,
       MAX(seconds) AS max_seconds, AVG(active_power) AS mean_active,
       COUNT(*) FILTER (WHERE reactive_power < 0) AS negative_reactive
FROM r GROUP BY heat_count
