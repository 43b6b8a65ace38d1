WITH platforms AS (
    SELECT * FROM keyed_stops
    WHERE is_positioned AND station IS NOT NULL AND coalesce(location_type, 0) = 0
)
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b, a.station AS station_a, b.station AS station_b,
       2 * 6371000 * asin(sqrt(
           pow(sin(radians(a.stop_lat - b.stop_lat) / 2), 2)
           + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
             * pow(sin(radians(a.stop_lon - b.stop_lon) / 2), 2)
       )) AS distance_m
FROM platforms AS a
JOIN platforms AS b ON b.stop_lat BETWEEN a.stop_lat - 0.003 AND a.stop_lat + 0.003
WHERE a.stop_id < b.stop_id AND a.station <> b.station AND distance_m <= 250
