SELECT station AS stop_name_normal,
       row_number() OVER (
           PARTITION BY station ORDER BY departure_secs, route_number, trip_headsign
       ) AS "position",
       departure_text AS "time", route_number AS route_no, trip_headsign AS destination
FROM calls_with_repeats
