-- Count, sum and spread of the shares measured at each stage of each hour.
WITH stages AS (
    SELECT line_id, date, 'feed' AS stage, [rougher_input_feed_au, rougher_input_feed_ag, rougher_input_feed_pb, rougher_input_feed_sol] AS shares FROM gold_process
    UNION ALL SELECT line_id, date, 'rougher' AS stage, [rougher_output_concentrate_au, rougher_output_concentrate_ag, rougher_output_concentrate_pb, rougher_output_concentrate_sol] AS shares FROM gold_process
    UNION ALL SELECT line_id, date, 'primary' AS stage, [primary_cleaner_output_concentrate_au, primary_cleaner_output_concentrate_ag, primary_cleaner_output_concentrate_pb, primary_cleaner_output_concentrate_sol] AS shares FROM gold_process
    UNION ALL SELECT line_id, date, 'final' AS stage, [final_output_concentrate_au, final_output_concentrate_ag, final_output_concentrate_pb, final_output_concentrate_sol] AS shares FROM gold_process
),
given AS (SELECT line_id, date, stage, list_filter(shares, lambda x: x IS NOT NULL AND NOT isnan(x)) AS x FROM stages)
SELECT line_id, date, stage, len(x)::INT AS readings, coalesce(list_sum(x), 0) AS total,
       list_min(x) AS lowest, list_max(x) AS highest, list_max(x) - list_min(x) AS span
FROM given
