WITH split AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, CAST(item_id AS VARCHAR) AS item, text FROM benchmark
    )
),
item_windows AS (
    SELECT item, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM split WHERE is_item AND len(words) > 0
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS place,
               unnest([array_to_string(words[i:i + 9], ' ') || ' '
                       FOR i IN generate_series(1, len(words))]) AS onward
        FROM split WHERE NOT is_item
    )
    JOIN item_windows ON split_part(onward, ' ', 1) = split_part(passage, ' ', 1)
    WHERE starts_with(onward, passage || ' ')
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE NOT is_item)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
