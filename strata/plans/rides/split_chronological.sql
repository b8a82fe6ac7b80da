-- 80/10/10 split of the demand feature rows in time order.
WITH f AS ($features),
p AS (SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS pos, COUNT(*) OVER () AS n FROM f)
SELECT ts, CASE WHEN pos < floor(0.8 * n) THEN 'train' WHEN pos < floor(0.9 * n) THEN 'validation'
                ELSE 'test' END AS split
FROM p
