SELECT route_number, direction_id,
       CAST(row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS INTEGER)
           AS "position",
       trip_id, stop_sequence, stop_name
FROM representatives JOIN stop_times USING (trip_id) JOIN stops USING (stop_id)
