WITH own_routes AS (SELECT route_id, coalesce("mode", 'unknown') AS "mode" FROM moded_routes),
own_trips AS (SELECT trip_id, "mode" FROM trips JOIN own_routes USING (route_id)),
own_rows AS (
    SELECT DISTINCT trip_id, stop_sequence, stop_id, parent_station, "mode"
    FROM stop_times JOIN own_trips USING (trip_id) JOIN stops USING (stop_id)
),
own_stops AS (
    SELECT stop_id, "mode" FROM own_rows
    UNION
    SELECT parent_station, "mode" FROM own_rows WHERE parent_station IN (SELECT stop_id FROM stops)
),
records AS (
    SELECT "mode", 'routes.txt' AS file_name, 1 AS n FROM own_routes
    UNION ALL SELECT "mode", 'trips.txt', 1 FROM own_trips
    UNION ALL SELECT "mode", 'stop_times.txt', 1 FROM own_rows
    UNION ALL SELECT "mode", 'stops.txt', 1 FROM own_stops
    UNION ALL SELECT "mode", unnest(['trips.txt', 'stop_times.txt', 'stops.txt']), 0 FROM own_routes
)
SELECT "mode", file_name, CAST(sum(n) AS BIGINT) AS n_records
FROM records
GROUP BY "mode", file_name
