-- Each KPI on d1 against d7 and d30, percent change on the current value.
WITH f AS (SELECT DISTINCT * FROM feed_actions WHERE CAST(time AS DATE) IN (DATE '$d1', DATE '$d7', DATE '$d30')),
m AS (SELECT DISTINCT * FROM message_actions WHERE CAST(time AS DATE) IN (DATE '$d1', DATE '$d7', DATE '$d30')),
days AS (SELECT * FROM (VALUES (DATE '$d1', 1), (DATE '$d7', 7), (DATE '$d30', 30)) t(d, k)),
fa AS (SELECT CAST(time AS DATE) AS d, COUNT(DISTINCT user_id) AS feed_users,
              COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1),
ma AS (SELECT CAST(time AS DATE) AS d, COUNT(DISTINCT user_id) AS messenger_users, COUNT(*) AS messages
       FROM m GROUP BY 1),
daily AS (SELECT days.k, COALESCE(feed_users, 0)::DOUBLE AS feed_users, COALESCE(views, 0)::DOUBLE AS views,
                 COALESCE(likes, 0)::DOUBLE AS likes,
                 CASE WHEN COALESCE(views, 0) = 0 THEN NULL ELSE likes::DOUBLE / views END AS ctr,
                 COALESCE(messenger_users, 0)::DOUBLE AS messenger_users,
                 COALESCE(messages, 0)::DOUBLE AS messages
          FROM days LEFT JOIN fa ON fa.d = days.d LEFT JOIN ma ON ma.d = days.d),
long AS (FROM daily UNPIVOT INCLUDE NULLS (value FOR metric IN (feed_users, views, likes, ctr, messenger_users, messages))),
wide AS (SELECT metric, MAX(value) FILTER (WHERE k = 1) AS value_1,
                MAX(value) FILTER (WHERE k = 7) AS value_7,
                MAX(value) FILTER (WHERE k = 30) AS value_30
         FROM long GROUP BY metric),
metrics AS (SELECT * FROM (VALUES ('feed_users'), ('views'), ('likes'), ('ctr'), ('messenger_users'), ('messages')) t(metric))
SELECT metrics.metric, value_1, value_7, value_30,
       CASE WHEN value_1 IS NULL OR value_1 = 0 OR value_7 IS NULL THEN NULL
            ELSE round_even(100 * (value_1 - value_7) / value_1, 1) END AS change_7,
       CASE WHEN value_1 IS NULL OR value_1 = 0 OR value_30 IS NULL THEN NULL
            ELSE round_even(100 * (value_1 - value_30) / value_1, 1) END AS change_30
FROM metrics LEFT JOIN wide ON wide.metric = metrics.metric
