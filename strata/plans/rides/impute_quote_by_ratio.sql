-- Missing upfront quotes filled from the metered price and the region's mean ratio.
WITH d AS (SELECT DISTINCT * FROM rides),
r AS (SELECT eu_indicator, AVG(metered_price / upfront_price) FILTER (
             WHERE upfront_price IS NOT NULL AND metered_price IS NOT NULL AND upfront_price <> 0) AS ratio
      FROM d GROUP BY 1),
f AS (SELECT d.order_try_id_new, d.upfront_price,
             CASE WHEN d.upfront_price IS NULL OR d.upfront_price = 0 THEN round_even(d.metered_price / r.ratio, 1)
                  ELSE d.upfront_price END AS filled,
             d.upfront_price IS NULL OR d.upfront_price = 0 AS missing
      FROM d LEFT JOIN r USING (eu_indicator))
SELECT order_try_id_new, upfront_price, filled, missing AND filled IS NOT NULL AS imputed FROM f
