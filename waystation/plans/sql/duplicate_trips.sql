WITH schedules AS (
    SELECT trip_id, list({'stop': stop_id, 'secs': departure_secs} ORDER BY stop_sequence) AS halts
    FROM (SELECT DISTINCT * FROM timed_rows)
    GROUP BY trip_id HAVING count(*) >= 2
)
SELECT trip_id, route_id, arg_min(trip_id, trip_ord) OVER same_run AS kept_trip_id,
       count(*) OVER same_run AS group_size
FROM trips JOIN schedules USING (trip_id)
WHERE route_id IS NOT NULL AND service_id IS NOT NULL
WINDOW same_run AS (PARTITION BY route_id, service_id, halts)
QUALIFY trip_id <> kept_trip_id
