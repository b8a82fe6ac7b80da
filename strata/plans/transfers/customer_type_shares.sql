-- Share of each customer type within each country, absent cells as 0.
WITH t AS (SELECT current_address_country AS country,
                  COALESCE(upper(trim(customer_type)), 'UNKNOWN') AS customer_type FROM account_holders),
g AS (SELECT c.country, k.customer_type FROM (SELECT DISTINCT country FROM t) c, (SELECT DISTINCT customer_type FROM t) k),
n AS (SELECT country, customer_type, COUNT(*) AS customers FROM t GROUP BY 1, 2)
SELECT g.country, g.customer_type, COALESCE(n.customers, 0) AS customers,
       COALESCE(COALESCE(n.customers, 0)::DOUBLE / SUM(COALESCE(n.customers, 0)) OVER (PARTITION BY g.country), 0) AS share
FROM g LEFT JOIN n USING (country, customer_type)
