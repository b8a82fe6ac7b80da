SELECT user_id, time AS last_seen, clean_os AS os, gender, age, source, city, country, exp_group
FROM (SELECT *, CASE lower(trim(os)) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE trim(os) END AS clean_os
      FROM feed_actions WHERE time IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time DESC, clean_os NULLS LAST, gender NULLS LAST,
    age NULLS LAST, source NULLS LAST, city NULLS LAST, country NULLS LAST, exp_group NULLS LAST) = 1
