-- First and last non-null temperature of every batch.
SELECT key, COUNT(*) AS readings, arg_min(temperature, measured_at) AS first_temp, MIN(measured_at) AS first_at,
       arg_max(temperature, measured_at) AS last_temp, MAX(measured_at) AS last_at
FROM temp_readings WHERE temperature IS NOT NULL GROUP BY key
