SELECT DISTINCT request_id, route_id, c.route_number, "mode", route_desc AS destination
FROM lookups AS q JOIN calls_with_repeats AS c ON c.station = q.stop_name
WHERE kind = 'modes' AND (hour_filter IS NULL OR hour_filter = departure_hour)
