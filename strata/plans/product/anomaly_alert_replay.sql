-- Causal interquartile verdicts for every 15-minute bucket of every metric.
WITH f AS (SELECT DISTINCT * FROM feed_actions $where),
m AS (SELECT DISTINCT * FROM message_actions $where),
fa AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS feed_users,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1),
ma AS (SELECT time_bucket(INTERVAL 15 MINUTE, time) AS ts, COUNT(DISTINCT user_id) AS messenger_users,
              COUNT(*) AS messages FROM m GROUP BY 1),
b AS (SELECT COALESCE(fa.ts, ma.ts) AS ts,
             COALESCE(feed_users, 0)::DOUBLE AS feed_users, COALESCE(views, 0)::DOUBLE AS views,
             COALESCE(likes, 0)::DOUBLE AS likes,
             CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
             COALESCE(messenger_users, 0)::DOUBLE AS messenger_users, COALESCE(messages, 0)::DOUBLE AS messages
      FROM fa FULL JOIN ma ON fa.ts = ma.ts),
sn AS (FROM b UNPIVOT INCLUDE NULLS (value FOR metric IN (feed_users, views, likes, ctr, messenger_users, messages))),
raw AS (SELECT metric, ts, value,
               COUNT(value) OVER w AS n_prev,
               quantile_cont(value, 0.25) OVER w AS q25,
               quantile_cont(value, 0.75) OVER w AS q75,
               LAG(value) OVER (PARTITION BY metric ORDER BY ts) AS prev
        FROM sn
        WINDOW w AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN $n PRECEDING AND 1 PRECEDING)),
bands AS (SELECT *, CASE WHEN n_prev = $n THEN q25 - $a * (q75 - q25) END AS low_raw,
                    CASE WHEN n_prev = $n THEN q75 + $a * (q75 - q25) END AS up_raw FROM raw),
sm AS (SELECT metric, ts, value, prev,
              AVG(low_raw) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS low,
              AVG(up_raw) OVER (PARTITION BY metric ORDER BY ts ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS up
       FROM bands)
SELECT metric, ts, value, low, up,
       COALESCE(value < low OR value > up, FALSE) AS is_alert,
       CASE WHEN prev IS NULL OR prev = 0 OR value IS NULL THEN NULL ELSE abs(1 - value / prev) END AS deviation
FROM sm $final
