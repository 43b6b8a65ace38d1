SELECT request_id, c.direction_id, count(DISTINCT departure_secs) AS n_departures,
       (max(departure_secs) - min(departure_secs)) / 60 / nullif(n_departures - 1, 0)
           AS avg_headway_min
FROM lookups AS q JOIN calls AS c ON c.station = q.stop_name AND c.route_number = q.route_number
WHERE kind = 'frequency'
  AND departure_hour >= coalesce(start_hour, 7) AND departure_hour < coalesce(end_hour, 9)
GROUP BY request_id, c.direction_id
