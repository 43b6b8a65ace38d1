SELECT service_date, route_number, station AS stop_name_normal, direction_id,
       count(*) AS n_departures, avg(gap) AS avg_headway_min, max(gap) AS max_headway_min,
       sum(gap * gap) / (2 * sum(gap)) AS expected_wait_min
FROM (
    SELECT *, (departure_secs - lag(departure_secs) OVER (
                  PARTITION BY service_date, route_number, station, direction_id
                  ORDER BY departure_secs
              )) / 60 AS gap
    FROM (
        SELECT DISTINCT service_date, route_number, station, direction_id, departure_secs
        FROM calls JOIN running USING (service_id)
        WHERE route_number IS NOT NULL AND departure_hour IN (7, 8)
    )
)
GROUP BY service_date, route_number, station, direction_id
HAVING count(*) >= 2
