SELECT from_station, to_station, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT route_id) AS n_routes,
       min(arrival_secs - departure_secs) FILTER (arrival_secs >= departure_secs) AS fastest_secs
FROM rides
GROUP BY from_station, to_station
