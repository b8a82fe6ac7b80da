-- Every toxic labelled document four times, others once.
SELECT d.doc_id, CAST(k AS INTEGER) AS copy, l.toxic
FROM documents d JOIN labels l USING (doc_id),
     LATERAL (SELECT UNNEST(range(1, CASE WHEN l.toxic = 1 THEN $repeat ELSE 1 END + 1)) AS k)
