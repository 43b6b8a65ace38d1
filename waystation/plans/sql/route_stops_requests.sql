SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY stop_sequence) AS INTEGER)
           AS "position",
       stop_sequence, stops.stop_name
FROM lookups AS q
JOIN representatives AS r
  ON r.route_number = q.route_number AND r.direction_id = coalesce(q.direction_id, 0)
JOIN stop_times USING (trip_id)
JOIN stops USING (stop_id)
WHERE kind = 'route_stops'
