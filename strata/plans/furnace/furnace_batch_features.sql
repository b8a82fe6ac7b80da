-- One feature row per batch passing the fault screens.
WITH a AS (SELECT key, COUNT(*) AS heat_count,
                  SUM(date_diff('microsecond', heat_start, heat_end) / 1e6) AS heating_seconds,
                  AVG(active_power) AS mean_active, AVG(reactive_power) AS mean_reactive,
                  COUNT(*) FILTER (WHERE reactive_power < 0) AS neg
           FROM arc_readings GROUP BY key),
t AS (SELECT key, COUNT(temperature) AS readings,
             arg_min(temperature, measured_at) FILTER (WHERE temperature IS NOT NULL) AS first_temp,
             arg_max(temperature, measured_at) FILTER (WHERE temperature IS NOT NULL) AS last_temp,
             MIN(measured_at) FILTER (WHERE temperature IS NOT NULL) AS first_measured_at,
             MAX(measured_at) FILTER (WHERE temperature IS NOT NULL) AS last_measured_at,
             COUNT(*) FILTER (WHERE temperature < 1500) AS low
      FROM temp_readings GROUP BY key)
SELECT key, heat_count, heating_seconds, mean_active, mean_reactive,
       CASE WHEN mean_reactive = 0 THEN NULL ELSE mean_active / mean_reactive END AS power_ratio,
       first_temp, last_temp, first_measured_at, last_measured_at
FROM a JOIN t USING (key)
WHERE neg = 0 AND low = 0 AND readings >= 2
