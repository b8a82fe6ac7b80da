SELECT game_id, name, platform, coalesce(corrected_year, year_of_release) AS year_of_release, genre,
       na_sales, eu_sales, jp_sales, other_sales, na_sales + eu_sales + jp_sales + other_sales AS total_sales,
       critic_score, try_cast(user_score AS double) AS user_score, coalesce(rating, 'other') AS rating,
       CASE rating WHEN 'EC' THEN 0 WHEN 'E' THEN 6 WHEN 'K-A' THEN 6 WHEN 'E10+' THEN 10 WHEN 'T' THEN 13
                   WHEN 'M' THEN 17 WHEN 'AO' THEN 18 END AS rating_age
FROM games
WHERE name IS NOT NULL AND coalesce(corrected_year, year_of_release) IS NOT NULL
