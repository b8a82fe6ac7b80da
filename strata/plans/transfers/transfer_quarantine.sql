-- Transfer rows failing validation with the rules they break.
WITH ids AS (SELECT transaction_id, COUNT(*) > 1 AS rep FROM transfers GROUP BY 1),
f AS (SELECT t.*, h.current_address_country AS country,
             rep AS repeated_id, t.amount_gbp <= 0 AS non_positive_amount,
             h.customer_id IS NULL AS unknown_customer,
             COALESCE(t.transaction_date < h.customer_since_date, FALSE) AS before_customer_since
      FROM transfers t JOIN ids USING (transaction_id)
      LEFT JOIN account_holders h ON h.customer_id = t.customer_id)
SELECT transaction_id, customer_id, amount_gbp, currency_route, transaction_date,
       list_filter([CASE WHEN repeated_id THEN 'repeated_id' END,
                    CASE WHEN non_positive_amount THEN 'non_positive_amount' END,
                    CASE WHEN unknown_customer THEN 'unknown_customer' END,
                    CASE WHEN before_customer_since THEN 'before_customer_since' END], lambda x: x IS NOT NULL) AS reasons
FROM f WHERE repeated_id OR non_positive_amount OR unknown_customer OR before_customer_since
