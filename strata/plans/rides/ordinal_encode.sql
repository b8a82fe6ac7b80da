-- 0-based rank of device name and app version among their sorted distinct values.
WITH d AS (SELECT DISTINCT * FROM rides),
dv AS (SELECT device_name, (row_number() OVER (ORDER BY device_name) - 1)::INT AS device_code
       FROM (SELECT DISTINCT device_name FROM d WHERE device_name IS NOT NULL)),
vv AS (SELECT rider_app_version, (row_number() OVER (ORDER BY rider_app_version) - 1)::INT AS version_code
       FROM (SELECT DISTINCT rider_app_version FROM d WHERE rider_app_version IS NOT NULL))
SELECT order_try_id_new, device_code, version_code
FROM d LEFT JOIN dv USING (device_name) LEFT JOIN vv USING (rider_app_version)
