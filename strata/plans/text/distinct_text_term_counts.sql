-- Term frequencies over the distinct texts.
WITH t AS (SELECT DISTINCT text FROM documents WHERE text IS NOT NULL),
c AS (SELECT text, term, COUNT(*) AS n
      FROM (SELECT text, UNNEST(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM t)
      GROUP BY text, term)
SELECT term, SUM(n)::BIGINT AS occurrences, COUNT(*) AS texts FROM c GROUP BY term
