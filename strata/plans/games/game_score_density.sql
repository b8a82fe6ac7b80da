-- Games per platform and cell of critic against user scores, with their mean sales.
WITH scored AS (
    SELECT platform, critic_score, try_cast(user_score AS DOUBLE) AS score,
           na_sales + eu_sales + jp_sales + other_sales AS sales
    FROM games
)
SELECT platform, (least(critic_score // 10, 9) * 10)::INT AS critic_from, least(floor(score), 9)::INT AS user_from,
       COUNT(*) AS games, AVG(sales) AS mean_sales
FROM scored
WHERE critic_score BETWEEN 0 AND 100 AND NOT isnan(score) AND score BETWEEN 0 AND 10
GROUP BY 1, 2, 3
