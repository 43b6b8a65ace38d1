SELECT route_number, station AS stop_name_normal, direction_id,
       count(DISTINCT departure_secs) AS n_departures,
       (max(departure_secs) - min(departure_secs)) / 60 / nullif(n_departures - 1, 0)
           AS avg_headway_min
FROM calls
WHERE route_number IS NOT NULL AND departure_hour IN (7, 8)
GROUP BY route_number, station, direction_id
