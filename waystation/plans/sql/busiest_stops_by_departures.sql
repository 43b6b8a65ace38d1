SELECT CAST(row_number() OVER (
           ORDER BY count(*) DESC, count(DISTINCT route_id) DESC, station
       ) AS INTEGER) AS "position",
       station AS stop_name_normal, count(*) AS n_departures, count(DISTINCT route_id) AS n_routes
FROM calls_with_repeats
GROUP BY station
QUALIFY "position" <= 10
