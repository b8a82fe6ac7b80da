-- Customers with the largest validated transfer volume.
WITH ids AS (SELECT transaction_id, COUNT(*) > 1 AS rep FROM transfers GROUP BY 1),
f AS (SELECT t.*, h.current_address_country AS country,
             rep AS repeated_id, t.amount_gbp <= 0 AS non_positive_amount,
             h.customer_id IS NULL AS unknown_customer,
             COALESCE(t.transaction_date < h.customer_since_date, FALSE) AS before_customer_since
      FROM transfers t JOIN ids USING (transaction_id)
      LEFT JOIN account_holders h ON h.customer_id = t.customer_id),
v AS (SELECT customer_id, MIN(country) AS country, SUM(amount_gbp::DECIMAL(38, 2))::DECIMAL(38, 2) AS volume,
             COUNT(*) AS transfers
      FROM f WHERE NOT (repeated_id OR non_positive_amount OR unknown_customer OR before_customer_since)
      GROUP BY customer_id)
SELECT customer_id, country, volume, transfers, volume::DOUBLE / (SELECT SUM(volume) FROM v)::DOUBLE AS share
FROM v ORDER BY volume DESC, customer_id LIMIT $k
