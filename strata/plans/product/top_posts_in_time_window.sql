-- Top posts by views per country on one weekday, strictly between two times of day.
WITH v AS (SELECT country, post_id, COUNT(*) AS views
           FROM (SELECT DISTINCT * FROM feed_actions)
           WHERE action = 'view' AND isodow(time) - 1 = $weekday
             AND CAST(time AS TIME) > TIME '$t1' AND CAST(time AS TIME) < TIME '$t2'
           GROUP BY 1, 2)
SELECT country, CAST(rank AS INTEGER) AS rank, post_id, views
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY views DESC, post_id) AS rank FROM v)
WHERE rank <= $k
