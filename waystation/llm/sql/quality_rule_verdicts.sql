WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body, string_split(body, chr(10)) AS lines,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(flatten(list([place, place + 1, place + 2]))) AS word
        FROM (
            SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                   unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
            FROM split
        )
        GROUP BY doc_id, three HAVING count(*) > 1
    )
    GROUP BY doc_id
),
lines AS (
    SELECT *,
           trim(regexp_replace(regexp_replace(lower(line), '\p{N}+', '0', 'g'),
                               '[^\p{L}\p{M}0]+', ' ', 'g')) AS normalised
    FROM (SELECT doc_id, source, md5(body) AS digest, unnest(lines) AS line FROM split)
),
line_totals AS (
    SELECT doc_id,
           count(line) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS n_dup_lines,
           count(*) FILTER (goes) AS n_lines_removed,
           coalesce(1 - sum(length(line)) FILTER (goes) / sum(length(line)), 1) AS share_left
    FROM (
        SELECT *, regexp_matches(line, '[^\x20\x09-\x0D]') AS has_word,
               normalised <> '' AND count(DISTINCT digest) OVER same_line > 10 AS goes
        FROM lines
        WINDOW same_line AS (PARTITION BY source, normalised)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
       coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed,
       NOT base_failed AND share_left >= 0.5 AS kept, n_lines_removed, share_left
FROM split JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
