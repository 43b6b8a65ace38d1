SELECT request_id, route_number, "mode", trip_headsign AS destination
FROM direct_rows
WHERE in_hour
