SELECT *, lower(regexp_replace(strip_accents(name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
              AS name_normal
FROM (
    SELECT 'stops' AS source_table, stop_id AS id, stop_name AS name FROM stops
    UNION ALL SELECT 'routes', route_id, route_desc FROM routes
    UNION ALL SELECT 'trips', trip_id, trip_headsign FROM trips
)
