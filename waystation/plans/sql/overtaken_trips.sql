WITH timed_hops AS (
    SELECT trip_id, stop_sequence, route_id, service_id, station, departure_secs,
           lead(station) OVER along AS next_station, lead(arrival_secs) OVER along AS arrival
    FROM calls
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
    QUALIFY station <> next_station AND arrival >= departure_secs
),
passed AS (
    SELECT a.trip_id, a.stop_sequence, route_id, max(a.arrival - b.arrival) AS secs
    FROM timed_hops AS a JOIN timed_hops AS b USING (route_id, service_id, station, next_station)
    WHERE b.departure_secs > a.departure_secs AND b.arrival < a.arrival
    GROUP BY ALL
)
SELECT trip_id, route_id, count(*) AS n_hops, max(secs) AS worst_secs
FROM passed
GROUP BY trip_id, route_id
