WITH arrivals AS (
    SELECT feed_id, release_no, max(received_at) AS ready_at
    FROM feed_files SEMI JOIN file_layouts USING (file_name) GROUP BY ALL
)
SELECT feed_id, release_no, ready_at,
       count(*) FILTER (file_name = 'routes.txt') AS n_routes,
       count(*) FILTER (file_name = 'trips.txt') AS n_trips,
       count(*) FILTER (file_name = 'stops.txt') AS n_stops,
       count(*) FILTER (file_name = 'stop_times.txt') AS n_stop_times
FROM complete
JOIN arrivals USING (feed_id, release_no)
LEFT JOIN accepted USING (feed_id, release_no)
WHERE complete.is_newest
GROUP BY feed_id, release_no, ready_at
