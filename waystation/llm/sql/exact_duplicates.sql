WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first(doc_id) OVER by_precedence AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER by_precedence = 1 AS kept, sha256(body) AS text_sha256
FROM normalised
WINDOW by_precedence AS (PARTITION BY body ORDER BY n_characters DESC, doc_id)
