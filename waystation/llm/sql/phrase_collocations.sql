WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) words
        FROM pieces, range(1, 6) AS sizes(size)
    )
    GROUP BY ALL HAVING f >= 100
),
covered AS (
    SELECT lang, words[first:last] AS words, max(f) AS longer_f
    FROM frequent, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
    GROUP BY ALL
),
scored AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r, CAST(n AS BIGINT) AS n,
           CAST(1000 * n * a // (CAST(l AS HUGEINT) * r) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    JOIN totals ON totals.lang = whole.lang
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM (SELECT *, array_to_string(words, ' ') AS phrase FROM scored)
LEFT JOIN covered USING (lang, words)
WHERE longer_f IS NULL OR longer_f < a
QUALIFY rank <= 2000
