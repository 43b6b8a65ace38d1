SELECT service_date,
       CAST(row_number() OVER (
           PARTITION BY service_date ORDER BY count(*) DESC, count(DISTINCT route_id) DESC, station
       ) AS INTEGER) AS "position",
       station AS stop_name_normal, count(*) AS n_departures, count(DISTINCT route_id) AS n_routes
FROM calls_with_repeats JOIN running USING (service_id)
GROUP BY service_date, station
QUALIFY "position" <= 10
