-- Feed rows per canonical os, with raw spellings and shares.
WITH c AS (SELECT CASE WHEN lower(trim(os)) = 'android' THEN 'Android'
                       WHEN lower(trim(os)) = 'ios' THEN 'iOS' ELSE trim(os) END AS os_c, os
           FROM feed_actions WHERE os IS NOT NULL)
SELECT os_c AS os, COUNT(DISTINCT os) AS raw_variants, COUNT(*) AS feed_rows,
       COUNT(*)::DOUBLE / SUM(COUNT(*)) OVER () AS share
FROM c GROUP BY os_c
