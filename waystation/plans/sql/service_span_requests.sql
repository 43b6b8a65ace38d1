SELECT request_id, min(shown) AS first_departure, max(shown) AS last_departure,
       (max(secs) - min(secs)) / 3600 AS active_hours
FROM lookups AS q
JOIN trip_starts AS t
  ON t.route_number = q.route_number AND t.direction_id = coalesce(q.direction_id, 0)
JOIN clock ON secs = start_secs
WHERE kind = 'span'
GROUP BY request_id
