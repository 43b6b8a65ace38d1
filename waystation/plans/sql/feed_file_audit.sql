WITH expected AS (
    SELECT DISTINCT feed_id, release_no,
           unnest(['routes.txt', 'trips.txt', 'stops.txt', 'stop_times.txt']) AS file_name
    FROM feed_files
),
sizes AS (
    SELECT feed_id, release_no, file_name, count(*) AS n
    FROM raw_lines WHERE line_no > 1 AND line <> '' GROUP BY ALL
)
SELECT feed_id, release_no, file_name,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN content = '' THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns'
            ELSE 'ok'
       END AS status,
       IF(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_columns,
       coalesce(n, 0) AS n_records, step IS NOT NULL AS release_complete
FROM expected
LEFT JOIN (SELECT DISTINCT * FROM feed_files) USING (feed_id, release_no, file_name)
LEFT JOIN headers USING (feed_id, release_no, file_name)
LEFT JOIN sizes USING (feed_id, release_no, file_name)
LEFT JOIN complete USING (feed_id, release_no)
