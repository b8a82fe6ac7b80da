-- Distinct feed rows after os canonicalisation, with the event date.
SELECT DISTINCT user_id, post_id, action, time, age, gender,
       CASE WHEN lower(trim(os)) = 'android' THEN 'Android'
            WHEN lower(trim(os)) = 'ios' THEN 'iOS' ELSE trim(os) END AS os,
       source, city, country, exp_group, CAST(time AS DATE) AS event_date
FROM feed_actions
