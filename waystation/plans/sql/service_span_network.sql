SELECT route_number, direction_id, min(shown) AS first_departure, max(shown) AS last_departure,
       (max(secs) - min(secs)) / 3600 AS active_hours
FROM trip_starts JOIN clock ON secs = start_secs
GROUP BY route_number, direction_id
