-- TF-IDF with vocabulary and document frequencies from labelled documents.
WITH c AS (SELECT doc_id, term, COUNT(*) AS cnt
           FROM (SELECT doc_id, UNNEST(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
           GROUP BY doc_id, term),
tr AS (SELECT DISTINCT doc_id FROM labels),
df AS (SELECT term, COUNT(*) AS df FROM c JOIN tr USING (doc_id) GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM tr),
r AS (SELECT c.doc_id, c.term, c.cnt * (ln((1.0 + n.n) / (1.0 + df.df)) + 1) AS raw FROM c JOIN df USING (term), n)
SELECT doc_id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM r
