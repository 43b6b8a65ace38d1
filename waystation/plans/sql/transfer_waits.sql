WITH day_calls AS (
    SELECT *, stop_sequence = min(stop_sequence) OVER (PARTITION BY trip_id) AS is_first,
           stop_sequence = max(stop_sequence) OVER (PARTITION BY trip_id) AS is_last
    FROM calls JOIN running USING (service_id)
    WHERE service_date = DATE '2025-03-12'
),
arrivals AS (SELECT * FROM day_calls WHERE NOT is_first AND arrival_secs IS NOT NULL),
waits AS (
    SELECT a.trip_id, a.stop_sequence, min(d.departure_secs - a.arrival_secs) AS wait
    FROM arrivals AS a JOIN day_calls AS d USING (station)
    WHERE NOT d.is_last AND d.route_id <> a.route_id
      AND d.departure_secs - a.arrival_secs BETWEEN 120 AND 3600
    GROUP BY ALL
)
SELECT station AS stop_name_normal, route_id, count(*) AS n_arrivals, count(wait) AS n_connected,
       avg(wait) AS avg_wait_secs, max(wait) AS max_wait_secs
FROM arrivals LEFT JOIN waits USING (trip_id, stop_sequence)
GROUP BY station, route_id
