-- Null count and share of every column of both event logs.
WITH fn AS (FROM (SELECT COUNT(*) AS total_rows,
        COUNT(*) FILTER (WHERE user_id IS NULL) AS user_id, COUNT(*) FILTER (WHERE post_id IS NULL) AS post_id,
        COUNT(*) FILTER (WHERE action IS NULL) AS action, COUNT(*) FILTER (WHERE time IS NULL) AS time,
        COUNT(*) FILTER (WHERE age IS NULL) AS age, COUNT(*) FILTER (WHERE gender IS NULL) AS gender,
        COUNT(*) FILTER (WHERE os IS NULL) AS os, COUNT(*) FILTER (WHERE source IS NULL) AS source,
        COUNT(*) FILTER (WHERE city IS NULL) AS city, COUNT(*) FILTER (WHERE country IS NULL) AS country,
        COUNT(*) FILTER (WHERE exp_group IS NULL) AS exp_group FROM feed_actions)
    UNPIVOT INCLUDE NULLS (nulls FOR column_name IN
      (user_id, post_id, action, time, age, gender, os, source, city, country, exp_group))),
mn AS (FROM (SELECT COUNT(*) AS total_rows,
        COUNT(*) FILTER (WHERE user_id IS NULL) AS user_id, COUNT(*) FILTER (WHERE receiver_id IS NULL) AS receiver_id,
        COUNT(*) FILTER (WHERE time IS NULL) AS time,
        COUNT(*) FILTER (WHERE age IS NULL) AS age, COUNT(*) FILTER (WHERE gender IS NULL) AS gender,
        COUNT(*) FILTER (WHERE os IS NULL) AS os, COUNT(*) FILTER (WHERE source IS NULL) AS source,
        COUNT(*) FILTER (WHERE city IS NULL) AS city, COUNT(*) FILTER (WHERE country IS NULL) AS country,
        COUNT(*) FILTER (WHERE exp_group IS NULL) AS exp_group FROM message_actions)
    UNPIVOT INCLUDE NULLS (nulls FOR column_name IN
      (user_id, receiver_id, time, age, gender, os, source, city, country, exp_group)))
SELECT 'feed_actions' AS table_name, column_name, nulls, total_rows, nulls::DOUBLE / total_rows AS share FROM fn
UNION ALL
SELECT 'message_actions', column_name, nulls, total_rows, nulls::DOUBLE / total_rows FROM mn
