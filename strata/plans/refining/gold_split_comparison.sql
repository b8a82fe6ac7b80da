WITH filled AS (
    SELECT line_id, date, split,
           last_value(COLUMNS(* EXCLUDE (line_id, date, split)) IGNORE NULLS) OVER (
               PARTITION BY split, line_id ORDER BY date ROWS UNBOUNDED PRECEDING)
    FROM gold_process),
long AS (
    SELECT * FROM filled UNPIVOT INCLUDE NULLS (
        x FOR input IN (COLUMNS(lambda c: c NOT IN ('line_id', 'date', 'split') AND NOT contains(c, '_output_')))))
SELECT input, split, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM long GROUP BY input, split
