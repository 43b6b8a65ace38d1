SELECT station AS stop_name_normal, count(*) AS n_departures, count(DISTINCT route_id) AS n_routes,
       min(departure_text) AS first_departure, max(departure_text) AS last_departure
FROM calls
GROUP BY station
