-- Quote check, calendar parts and percent gaps per ride try.
SELECT order_try_id_new,
       CASE WHEN upfront_price >= 0.8 * metered_price AND upfront_price <= 1.2 * metered_price THEN 0 ELSE 1 END
         AS price_check,
       hour(calc_created) AS hour, isodow(calc_created) - 1 AS weekday,
       round_even(100 * (distance - predicted_distance) / NULLIF(predicted_distance, 0), 2) AS distance_diff,
       round_even(100 * (duration - predicted_duration) / NULLIF(predicted_duration, 0), 2) AS duration_diff,
       round_even(100 * (metered_price - upfront_price) / NULLIF(upfront_price, 0), 2) AS price_diff
FROM (SELECT DISTINCT * FROM rides)
