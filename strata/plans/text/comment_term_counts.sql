-- Term counts per document.
SELECT doc_id, term, COUNT(*) AS count
FROM (SELECT doc_id, UNNEST(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
GROUP BY doc_id, term
