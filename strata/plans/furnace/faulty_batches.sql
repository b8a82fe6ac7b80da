-- Batches failing a screen, with the reasons in rule order.
WITH a AS (SELECT key, COUNT(*) AS heat_count, COUNT(*) FILTER (WHERE reactive_power < 0) AS neg
           FROM arc_readings GROUP BY key),
t AS (SELECT key, COUNT(temperature) AS readings, COUNT(*) FILTER (WHERE temperature < 1500) AS low
      FROM temp_readings GROUP BY key),
j AS (SELECT COALESCE(a.key, t.key) AS key, COALESCE(neg, 0) > 0 AS r1, COALESCE(low, 0) > 0 AS r2,
             COALESCE(readings, 0) < 2 AS r3, heat_count IS NULL AS r4
      FROM a FULL JOIN t ON a.key = t.key)
SELECT key, list_filter([CASE WHEN r1 THEN 'negative_reactive_power' END, CASE WHEN r2 THEN 'low_temperature' END,
                         CASE WHEN r3 THEN 'few_readings' END, CASE WHEN r4 THEN 'no_heating' END],
                        lambda x: x IS NOT NULL) AS reasons
FROM j WHERE r1 OR r2 OR r3 OR r4
