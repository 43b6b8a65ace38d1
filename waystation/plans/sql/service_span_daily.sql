SELECT service_date, route_number, direction_id, count(*) AS n_trips,
       min(shown) AS first_departure, max(shown) AS last_departure,
       (max(secs) - min(secs)) / 3600 AS active_hours, nullif(max(pause), 0) AS longest_pause_secs
FROM (
    SELECT *, secs - lag(secs) OVER (
                  PARTITION BY service_date, route_number, direction_id ORDER BY secs
              ) AS pause
    FROM trip_starts JOIN running USING (service_id) JOIN clock ON secs = start_secs
)
GROUP BY service_date, route_number, direction_id
