WITH trip_patterns AS (
    SELECT route_id, direction_id, trip_id, trip_ord,
           list(station ORDER BY stop_sequence) AS pattern
    FROM calls GROUP BY ALL
)
SELECT route_id, direction_id,
       CAST(row_number() OVER (
           PARTITION BY route_id, direction_id ORDER BY count(*) DESC, min(trip_ord)
       ) AS INTEGER) AS pattern_no,
       array_to_string(pattern, ' > ') AS stations, CAST(len(pattern) AS INTEGER) AS n_calls,
       count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY route_id, direction_id) AS "share",
       arg_min(trip_id, trip_ord) AS first_trip_id
FROM trip_patterns
GROUP BY route_id, direction_id, pattern
