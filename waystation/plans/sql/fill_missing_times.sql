WITH numbered AS (
    SELECT trip_id, stop_sequence, departure_secs AS secs,
           row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS place
    FROM (SELECT DISTINCT * FROM timed_rows)
),
timed AS (SELECT * FROM numbered WHERE secs IS NOT NULL)
SELECT r.trip_id, r.stop_sequence,
       CAST(CASE WHEN r.secs IS NOT NULL THEN r.secs
                 WHEN b.secs >= a.secs
                     THEN a.secs + (b.secs - a.secs) * (r.place - a.place) // (b.place - a.place)
            END AS INTEGER) AS departure_secs,
       CASE WHEN r.secs IS NOT NULL THEN 'given'
            WHEN b.secs >= a.secs THEN 'estimated'
            ELSE 'unknown'
       END AS "source"
FROM numbered AS r
ASOF LEFT JOIN timed AS a ON r.trip_id = a.trip_id AND r.place > a.place
ASOF LEFT JOIN timed AS b ON r.trip_id = b.trip_id AND r.place < b.place
