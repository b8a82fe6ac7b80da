-- Validated transfer volume per month and route class, with the change against the previous month.
WITH ids AS (SELECT transaction_id, COUNT(*) > 1 AS rep FROM transfers GROUP BY 1),
f AS (SELECT t.*, rep AS repeated_id, t.amount_gbp <= 0 AS non_positive_amount,
             h.customer_id IS NULL AS unknown_customer,
             COALESCE(t.transaction_date < h.customer_since_date, FALSE) AS before_customer_since
      FROM transfers t JOIN ids USING (transaction_id)
      LEFT JOIN account_holders h ON h.customer_id = t.customer_id),
v AS (SELECT *, upper(trim(currency_route)) AS route FROM f
      WHERE NOT (repeated_id OR non_positive_amount OR unknown_customer OR before_customer_since)),
c AS (SELECT *, COALESCE(split_part(route, '-', 1) = 'GBP', FALSE)::INT
              + COALESCE(split_part(route, '-', 2) = 'GBP', FALSE)::INT AS hits FROM v),
per AS (SELECT date_trunc('month', transaction_date)::DATE AS month,
               CASE WHEN route IS NULL THEN 'unknown' WHEN hits = 2 THEN 'same' WHEN hits = 1 THEN 'cross'
                    ELSE 'other' END AS route_class,
               SUM(amount_gbp::DECIMAL(38, 2))::DECIMAL(38, 2) AS validated_amount, COUNT(*) AS validated_count
        FROM c GROUP BY 1, 2)
SELECT p.month, p.route_class, p.validated_amount, p.validated_count, q.validated_amount AS previous_amount,
       CASE WHEN q.validated_amount <> 0
            THEN (p.validated_amount - q.validated_amount)::DOUBLE * 100.0 / q.validated_amount::DOUBLE END
         AS change_pct
FROM per p LEFT JOIN per q ON q.route_class = p.route_class AND q.month = p.month - INTERVAL 1 MONTH
