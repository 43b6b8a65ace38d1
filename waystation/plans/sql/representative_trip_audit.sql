WITH sizes AS (SELECT trip_id, count(DISTINCT station) AS n_stations FROM calls GROUP BY trip_id),
served AS (
    SELECT route_number, direction_id, count(DISTINCT station) AS n_all FROM calls GROUP BY ALL
)
SELECT route_number, direction_id, count(*) AS n_trips, arg_min(t.trip_id, trip_ord) AS trip_id,
       arg_min(coalesce(n_stations, 0), trip_ord) AS n_listed, coalesce(max(n_all), 0) AS n_served,
       n_served - n_listed AS n_missed,
       first(t.trip_id ORDER BY coalesce(n_stations, 0) DESC, trip_ord) AS fullest_trip_id
FROM routed_trips AS t
LEFT JOIN sizes USING (trip_id)
LEFT JOIN served USING (route_number, direction_id)
WHERE route_number IS NOT NULL AND direction_id IS NOT NULL
GROUP BY route_number, direction_id
