-- Views per os and country, top five countries named and the rest as other.
WITH v AS (SELECT CASE WHEN lower(trim(os)) = 'android' THEN 'Android'
                       WHEN lower(trim(os)) = 'ios' THEN 'iOS' ELSE trim(os) END AS os,
                  country, COUNT(*) AS views
           FROM (SELECT DISTINCT * FROM feed_actions) WHERE action = 'view' GROUP BY 1, 2),
r AS (SELECT os, CASE WHEN row_number() OVER (PARTITION BY os ORDER BY views DESC, country) <= 5
                      THEN country ELSE 'other' END AS country, views FROM v)
SELECT os, country, SUM(views)::BIGINT AS views,
       SUM(views)::DOUBLE / SUM(SUM(views)) OVER (PARTITION BY os) AS share
FROM r GROUP BY os, country
