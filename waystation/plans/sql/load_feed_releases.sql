SELECT feed_id, release_no, trip_id, stop_sequence, stop_id, stop_name,
       lower(regexp_replace(strip_accents(stop_name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
           AS stop_name_normal,
       departure_time, route_id, route_number, route_type, service_id, trip_headsign, direction_id
FROM release_stop_times
JOIN release_trips USING (feed_id, release_no, trip_id)
JOIN release_routes USING (feed_id, release_no, route_id)
JOIN release_stops USING (feed_id, release_no, stop_id)
