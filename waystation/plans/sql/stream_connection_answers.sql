SELECT request_id, IF(route_id IS NULL, 'no_direct', 'direct') AS status, route_id, route_number,
       trip_headsign AS destination
FROM journeys LEFT JOIN (SELECT * FROM direct_rows WHERE in_hour) USING (request_id)
