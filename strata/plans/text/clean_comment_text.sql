-- Lower-case letter-only words of two or more letters.
SELECT doc_id,
       trim(regexp_replace(
         regexp_replace(' ' || regexp_replace(lower(text), '[^\p{L}]', ' ', 'g') || ' ',
                        ' (\p{L} )+', ' ', 'g'),
         '\s+', ' ', 'g')) AS clean_text
FROM documents
