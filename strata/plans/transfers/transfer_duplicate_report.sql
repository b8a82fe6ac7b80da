-- Exact repeats, reused ids and conflicting ids of the transfer table.
WITH c AS (SELECT transaction_id, COUNT(*) AS copies FROM transfers
           GROUP BY transaction_id, customer_id, amount_gbp, currency_route, transaction_date),
i AS (SELECT transaction_id, SUM(copies) AS n, COUNT(*) AS variants FROM c GROUP BY 1)
SELECT (SELECT SUM(copies) FROM c)::BIGINT AS total_rows, (SELECT COUNT(*) FROM c) AS distinct_rows,
       (SELECT SUM(copies) FROM c)::BIGINT - (SELECT COUNT(*) FROM c) AS surplus_rows,
       COUNT(*) FILTER (WHERE n > 1) AS repeated_ids,
       COALESCE(SUM(n) FILTER (WHERE n > 1), 0)::BIGINT AS rows_with_repeated_id,
       COUNT(*) FILTER (WHERE variants > 1) AS conflicting_ids
FROM i
