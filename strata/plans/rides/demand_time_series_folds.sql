-- Expanding-window folds over the demand feature rows.
WITH f AS ($features),
p AS (SELECT ts, row_number() OVER (ORDER BY ts) - 1 AS pos, COUNT(*) OVER () AS n FROM f),
k AS (SELECT UNNEST(range(1, $k + 1)) AS fold),
r AS (SELECT fold, ts, pos, n, floor(n / ($k + 1)) AS m FROM p, k)
SELECT CAST(fold AS INTEGER) AS fold, ts,
       CASE WHEN pos < n - ($k - fold + 1) * m THEN 'train' ELSE 'test' END AS role
FROM r WHERE pos < n - ($k - fold) * m
