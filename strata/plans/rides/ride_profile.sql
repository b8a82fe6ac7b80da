-- Column profile of the ride table: one row per column with counts, mode and numeric summary.
WITH types AS (
    SELECT column_name,
           CASE lower(data_type) WHEN 'varchar' THEN 'string' WHEN 'integer' THEN 'int' WHEN 'timestamp' THEN 'timestamp_ntz' ELSE lower(data_type) END
               AS data_type,
           lower(data_type) IN ('bigint', 'integer', 'double', 'float', 'smallint', 'tinyint') AS numeric
    FROM information_schema.columns WHERE table_name = 'rides'
),
as_text AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM rides),
cells AS (FROM as_text UNPIVOT INCLUDE NULLS (txt FOR column_name IN (COLUMNS(*)))),
typed AS (
    SELECT c.column_name, t.data_type, c.txt, CASE WHEN t.numeric THEN CAST(c.txt AS DOUBLE) END AS num
    FROM cells c JOIN types t USING (column_name)
),
counts AS (
    SELECT column_name, txt, COUNT(*) AS c FROM typed WHERE txt IS NOT NULL GROUP BY 1, 2
),
tops AS (
    SELECT column_name, arg_min(txt, (-c, txt)) AS top, MAX(c) AS top_count FROM counts GROUP BY 1
)
SELECT t.column_name, t.data_type,
       COUNT(t.txt) AS non_null, COUNT(*) - COUNT(t.txt) AS nulls, COUNT(DISTINCT t.txt) AS "distinct",
       ANY_VALUE(tops.top) AS top, ANY_VALUE(tops.top_count) AS top_count,
       AVG(num) AS mean, STDDEV_SAMP(num) AS std, MIN(num) AS min,
       quantile_cont(num, 0.25) AS q25, quantile_cont(num, 0.5) AS q50, quantile_cont(num, 0.75) AS q75,
       MAX(num) AS max
FROM typed t LEFT JOIN tops USING (column_name)
GROUP BY t.column_name, t.data_type
