-- Violations per validation rule and for any rule.
WITH ids AS (SELECT transaction_id, COUNT(*) > 1 AS rep FROM transfers GROUP BY 1),
f AS (SELECT t.*, h.current_address_country AS country,
             rep AS repeated_id, t.amount_gbp <= 0 AS non_positive_amount,
             h.customer_id IS NULL AS unknown_customer,
             COALESCE(t.transaction_date < h.customer_since_date, FALSE) AS before_customer_since
      FROM transfers t JOIN ids USING (transaction_id)
      LEFT JOIN account_holders h ON h.customer_id = t.customer_id),
c AS (SELECT COUNT(*) AS total_rows,
             COUNT(*) FILTER (WHERE repeated_id) AS repeated_id,
             COUNT(*) FILTER (WHERE non_positive_amount) AS non_positive_amount,
             COUNT(*) FILTER (WHERE unknown_customer) AS unknown_customer,
             COUNT(*) FILTER (WHERE before_customer_since) AS before_customer_since,
             COUNT(*) FILTER (WHERE repeated_id OR non_positive_amount OR unknown_customer OR before_customer_since) AS "all"
      FROM f)
SELECT rule, violations, total_rows, 1 - violations::DOUBLE / total_rows AS kept_share
FROM c UNPIVOT (violations FOR rule IN (repeated_id, non_positive_amount, unknown_customer, before_customer_since, "all"))
