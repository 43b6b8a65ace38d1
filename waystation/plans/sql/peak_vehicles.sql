WITH runs AS (
    SELECT service_date, route_id, trip_id, start_secs, end_secs
    FROM trip_extents JOIN running USING (service_id)
    WHERE end_secs > start_secs
),
loads AS (
    SELECT service_date, route_id, a.trip_id, a.start_secs AS secs, count(*) AS under_way
    FROM runs AS a JOIN runs AS b USING (service_date, route_id)
    WHERE b.start_secs <= a.start_secs AND a.start_secs < b.end_secs
    GROUP BY ALL
)
SELECT service_date, route_id, count(*) AS n_trips, max(under_way) AS peak_vehicles,
       first(shown ORDER BY under_way DESC, secs) AS peak_time
FROM loads JOIN clock USING (secs)
GROUP BY service_date, route_id
