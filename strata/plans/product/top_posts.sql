-- The $k posts reaching most distinct users.
SELECT post_id, COUNT(DISTINCT user_id) AS coverage,
       COUNT(*) FILTER (WHERE action = 'view') AS views,
       COUNT(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN COUNT(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE action = 'like'))::DOUBLE / COUNT(*) FILTER (WHERE action = 'view') END AS ctr
FROM (SELECT DISTINCT * FROM feed_actions)
GROUP BY post_id
ORDER BY coverage DESC, post_id
LIMIT $k
