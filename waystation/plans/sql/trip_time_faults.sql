WITH checked AS (
    SELECT trip_id, stop_sequence,
           (arrival_time IS NOT NULL AND arrival_secs IS NULL)
               OR (departure_time IS NOT NULL AND departure_secs IS NULL) AS unreadable,
           (arrival_secs IS NOT NULL AND arrival_time[2] = ':')
               OR (departure_secs IS NOT NULL AND departure_time[2] = ':') AS unpadded,
           departure_secs IS NULL
               AND (lag(trip_id) OVER along IS NULL OR lead(trip_id) OVER along IS NULL)
               AS untimed_end,
           departure_secs < arrival_secs AS leaves_early,
           departure_secs < lag(departure_secs IGNORE NULLS) OVER along AS backwards
    FROM (SELECT DISTINCT * FROM timed_rows)
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
)
SELECT trip_id, stop_sequence, fault
FROM checked
UNPIVOT (applies FOR fault IN (unreadable, unpadded, untimed_end, leaves_early, backwards))
WHERE applies
