-- Cube of one day: per-user activity summed by os, gender and age.
WITH f AS (SELECT DISTINCT * FROM feed_actions WHERE CAST(time AS DATE) = DATE '$day'),
m AS (SELECT DISTINCT * FROM message_actions WHERE CAST(time AS DATE) = DATE '$day'),
attr_rows AS (
  SELECT user_id, time, os, gender, age FROM f
  UNION ALL SELECT user_id, time, os, gender, age FROM m),
attr AS (
  SELECT user_id,
         arg_min(struct_pack(os := CASE WHEN lower(trim(os)) = 'android' THEN 'Android'
                                        WHEN lower(trim(os)) = 'ios' THEN 'iOS' ELSE trim(os) END,
                             gender := gender, age := age),
                 struct_pack(t := -epoch_us(time),
                             o := CASE WHEN lower(trim(os)) = 'android' THEN 'Android'
                                       WHEN lower(trim(os)) = 'ios' THEN 'iOS' ELSE trim(os) END,
                             gn := gender IS NULL, g := gender, an := age IS NULL, a := age)) AS s
  FROM attr_rows GROUP BY user_id),
fv AS (SELECT user_id, COUNT(*) FILTER (WHERE action = 'view') AS views,
              COUNT(*) FILTER (WHERE action = 'like') AS likes FROM f GROUP BY 1),
sent AS (SELECT user_id, COUNT(*) AS messages_sent, COUNT(DISTINCT receiver_id) AS users_sent FROM m GROUP BY 1),
recv AS (SELECT receiver_id AS user_id, COUNT(*) AS messages_received, COUNT(DISTINCT user_id) AS users_received
         FROM m GROUP BY 1),
users AS (SELECT user_id FROM fv UNION SELECT user_id FROM sent UNION SELECT user_id FROM recv),
per_user AS (
  SELECT u.user_id,
         COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
         COALESCE(messages_received, 0) AS messages_received, COALESCE(messages_sent, 0) AS messages_sent,
         COALESCE(users_received, 0) AS users_received, COALESCE(users_sent, 0) AS users_sent,
         COALESCE(attr.s.os, 'unknown') AS os, COALESCE(attr.s.gender, 'unknown') AS gender,
         COALESCE(CAST(attr.s.age AS VARCHAR), 'unknown') AS age
  FROM users u LEFT JOIN fv USING (user_id) LEFT JOIN sent USING (user_id)
       LEFT JOIN recv USING (user_id) LEFT JOIN attr USING (user_id)),
slices AS (
  SELECT 'os' AS dimension, os AS dimension_value, * EXCLUDE (os, gender, age, user_id) FROM per_user
  UNION ALL SELECT 'gender', gender, * EXCLUDE (os, gender, age, user_id) FROM per_user
  UNION ALL SELECT 'age', age, * EXCLUDE (os, gender, age, user_id) FROM per_user)
SELECT DATE '$day' AS event_date, dimension, dimension_value,
       SUM(views)::BIGINT AS views, SUM(likes)::BIGINT AS likes,
       SUM(messages_received)::BIGINT AS messages_received, SUM(messages_sent)::BIGINT AS messages_sent,
       SUM(users_received)::BIGINT AS users_received, SUM(users_sent)::BIGINT AS users_sent
FROM slices GROUP BY dimension, dimension_value
