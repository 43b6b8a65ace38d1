SELECT request_id,
       CAST(row_number() OVER (
           PARTITION BY request_id ORDER BY departs_at, trip_id, stop_sequence
       ) AS INTEGER) AS "position",
       departs_at, trip_id, route_no, trip_headsign AS destination
FROM (
    SELECT request_id, asked_at, trip_id, stop_sequence, c.route_number AS route_no, trip_headsign,
           service_date + to_seconds(departure_secs) AS departs_at
    FROM lookups AS q
    JOIN calls AS c ON c.station = q.stop_name
    JOIN running USING (service_id)
    WHERE kind = 'timetable' AND (q.route_number IS NULL OR q.route_number = c.route_number)
)
WHERE departs_at >= asked_at AND departs_at < asked_at + INTERVAL 24 HOURS
QUALIFY "position" <= 5
