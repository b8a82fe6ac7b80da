-- Population z-scores of the batch features.
WITH a AS (SELECT key, COUNT(*) AS heat_count,
                  SUM(date_diff('microsecond', heat_start, heat_end) / 1e6) AS heating_seconds,
                  AVG(active_power) AS mean_active, AVG(reactive_power) AS mean_reactive,
                  COUNT(*) FILTER (WHERE reactive_power < 0) AS neg
           FROM arc_readings GROUP BY key),
t AS (SELECT key, COUNT(temperature) AS readings,
             arg_min(temperature, measured_at) FILTER (WHERE temperature IS NOT NULL) AS first_temp,
             arg_max(temperature, measured_at) FILTER (WHERE temperature IS NOT NULL) AS last_temp,
             COUNT(*) FILTER (WHERE temperature < 1500) AS low
      FROM temp_readings GROUP BY key),
f AS (SELECT key, heat_count::DOUBLE AS heat_count, heating_seconds, mean_active, mean_reactive,
             CASE WHEN mean_reactive = 0 THEN NULL ELSE mean_active / mean_reactive END AS power_ratio,
             first_temp, last_temp
      FROM a JOIN t USING (key) WHERE neg = 0 AND low = 0 AND readings >= 2)
SELECT key,
       (heat_count - AVG(heat_count) OVER ()) / NULLIF(stddev_pop(heat_count) OVER (), 0) AS heat_count,
       (heating_seconds - AVG(heating_seconds) OVER ()) / NULLIF(stddev_pop(heating_seconds) OVER (), 0) AS heating_seconds,
       (mean_active - AVG(mean_active) OVER ()) / NULLIF(stddev_pop(mean_active) OVER (), 0) AS mean_active,
       (mean_reactive - AVG(mean_reactive) OVER ()) / NULLIF(stddev_pop(mean_reactive) OVER (), 0) AS mean_reactive,
       (power_ratio - AVG(power_ratio) OVER ()) / NULLIF(stddev_pop(power_ratio) OVER (), 0) AS power_ratio,
       (first_temp - AVG(first_temp) OVER ()) / NULLIF(stddev_pop(first_temp) OVER (), 0) AS first_temp,
       last_temp
FROM f
