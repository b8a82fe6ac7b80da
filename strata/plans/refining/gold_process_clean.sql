WITH filled AS (
    SELECT line_id, date, split,
           last_value(COLUMNS(* EXCLUDE (line_id, date, split)) IGNORE NULLS) OVER (
               PARTITION BY line_id ORDER BY date ROWS UNBOUNDED PRECEDING)
    FROM gold_process),
sums AS (
    SELECT line_id, date,
           coalesce(rougher_input_feed_au, 0) + coalesce(rougher_input_feed_ag, 0) + coalesce(rougher_input_feed_pb, 0) + coalesce(rougher_input_feed_sol, 0)
               AS feed_sum,
           coalesce(rougher_output_concentrate_au, 0) + coalesce(rougher_output_concentrate_ag, 0) + coalesce(rougher_output_concentrate_pb, 0) + coalesce(rougher_output_concentrate_sol, 0)
               AS rougher_sum,
           coalesce(primary_cleaner_output_concentrate_au, 0) + coalesce(primary_cleaner_output_concentrate_ag, 0) + coalesce(primary_cleaner_output_concentrate_pb, 0) + coalesce(primary_cleaner_output_concentrate_sol, 0)
               AS primary_sum,
           coalesce(final_output_concentrate_au, 0) + coalesce(final_output_concentrate_ag, 0) + coalesce(final_output_concentrate_pb, 0) + coalesce(final_output_concentrate_sol, 0)
               AS final_sum,
           rougher_output_recovery, final_output_recovery
    FROM filled)
SELECT * FROM sums WHERE feed_sum > 1 AND rougher_sum > 1 AND primary_sum > 1 AND final_sum > 1
