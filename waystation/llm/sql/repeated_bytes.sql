WITH split AS (
    SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS bytes FROM documents
),
bytes AS (SELECT doc_id, unnest(bytes) AS byte, generate_subscripts(bytes, 1) AS place FROM split),
windows AS (
    SELECT *, string_agg(byte, '') OVER onward AS string, count(*) OVER onward = 100 AS is_whole
    FROM bytes
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place, byte,
           is_whole AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1
               AS is_repeat
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS goes
    FROM repeats
),
spans AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
           AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
