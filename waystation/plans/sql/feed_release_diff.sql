WITH versions AS (
    SELECT feed_id, step, trip_id,
           [route_id, service_id, trip_headsign, CAST(direction_id AS VARCHAR)] AS labels,
           list({'place': stop_sequence, 'stop': stop_id} ORDER BY stop_sequence) AS path,
           list(departure_time ORDER BY stop_sequence) AS times
    FROM release_trips
    JOIN complete USING (feed_id, release_no)
    LEFT JOIN release_stop_times USING (feed_id, release_no, trip_id)
    GROUP BY ALL
)
SELECT feed_id, release_no, trip_id, previous_release,
       CASE WHEN earlier.labels IS NULL THEN 'added'
            WHEN later.labels IS NULL THEN 'removed'
            WHEN earlier.path IS DISTINCT FROM later.path THEN 'rerouted'
            WHEN earlier.times IS DISTINCT FROM later.times THEN 'retimed'
            WHEN earlier.labels IS DISTINCT FROM later.labels THEN 'relabelled'
       END AS change
FROM versions AS later
FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM versions) AS earlier
    USING (feed_id, step, trip_id)
JOIN complete USING (feed_id, step)
WHERE step > 1 AND change IS NOT NULL
