-- Raw and validated transfer volume per country and route class for dates in [start, end].
WITH ids AS (SELECT transaction_id, COUNT(*) > 1 AS rep FROM transfers GROUP BY 1),
f AS (SELECT t.*, h.current_address_country AS country,
             rep AS repeated_id, t.amount_gbp <= 0 AS non_positive_amount,
             h.customer_id IS NULL AS unknown_customer,
             COALESCE(t.transaction_date < h.customer_since_date, FALSE) AS before_customer_since
      FROM transfers t JOIN ids USING (transaction_id)
      LEFT JOIN account_holders h ON h.customer_id = t.customer_id),
r AS (SELECT *, upper(trim(currency_route)) AS route,
             NOT (repeated_id OR non_positive_amount OR unknown_customer OR before_customer_since) AS valid
      FROM f WHERE transaction_date BETWEEN DATE '$start' AND DATE '$end'),
c AS (SELECT *, COALESCE(split_part(route, '-', 1) = '$currency', FALSE)::INT
              + COALESCE(split_part(route, '-', 2) = '$currency', FALSE)::INT AS hits FROM r)
SELECT country,
       CASE WHEN route IS NULL THEN 'unknown' WHEN hits = 2 THEN 'same' WHEN hits = 1 THEN 'cross' ELSE 'other' END
         AS route_class,
       SUM(amount_gbp::DECIMAL(38, 2))::DECIMAL(38, 2) AS raw_amount,
       COALESCE(SUM(amount_gbp::DECIMAL(38, 2)) FILTER (WHERE valid), 0)::DECIMAL(38, 2) AS validated_amount,
       COUNT(*) AS raw_count, COUNT(*) FILTER (WHERE valid) AS validated_count
FROM c GROUP BY 1, 2
