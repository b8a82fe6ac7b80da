WITH filled AS (
    SELECT line_id, date, split,
           last_value(COLUMNS(* EXCLUDE (line_id, date, split)) IGNORE NULLS) OVER (
               PARTITION BY line_id ORDER BY date ROWS UNBOUNDED PRECEDING)
    FROM gold_process)
SELECT 'au' AS metal, 'feed' AS stage, avg(rougher_input_feed_au) AS mean_share FROM filled
UNION ALL SELECT 'au' AS metal, 'rougher' AS stage, avg(rougher_output_concentrate_au) AS mean_share FROM filled
UNION ALL SELECT 'au' AS metal, 'primary_cleaner' AS stage, avg(primary_cleaner_output_concentrate_au) AS mean_share FROM filled
UNION ALL SELECT 'au' AS metal, 'final' AS stage, avg(final_output_concentrate_au) AS mean_share FROM filled
UNION ALL SELECT 'ag' AS metal, 'feed' AS stage, avg(rougher_input_feed_ag) AS mean_share FROM filled
UNION ALL SELECT 'ag' AS metal, 'rougher' AS stage, avg(rougher_output_concentrate_ag) AS mean_share FROM filled
UNION ALL SELECT 'ag' AS metal, 'primary_cleaner' AS stage, avg(primary_cleaner_output_concentrate_ag) AS mean_share FROM filled
UNION ALL SELECT 'ag' AS metal, 'final' AS stage, avg(final_output_concentrate_ag) AS mean_share FROM filled
UNION ALL SELECT 'pb' AS metal, 'feed' AS stage, avg(rougher_input_feed_pb) AS mean_share FROM filled
UNION ALL SELECT 'pb' AS metal, 'rougher' AS stage, avg(rougher_output_concentrate_pb) AS mean_share FROM filled
UNION ALL SELECT 'pb' AS metal, 'primary_cleaner' AS stage, avg(primary_cleaner_output_concentrate_pb) AS mean_share FROM filled
UNION ALL SELECT 'pb' AS metal, 'final' AS stage, avg(final_output_concentrate_pb) AS mean_share FROM filled
