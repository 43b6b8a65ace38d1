SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY departure_secs, c.route_number, trip_headsign
       ) AS "position",
       departure_text AS "time", c.route_number AS route_no, trip_headsign AS destination
FROM lookups AS q JOIN calls_with_repeats AS c ON c.station = q.stop_name
WHERE kind = 'timetable'
  AND (q.route_number IS NULL OR q.route_number = c.route_number)
  AND (hour_filter IS NULL OR hour_filter = departure_hour)
