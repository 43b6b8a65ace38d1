WITH hours AS (
    SELECT station,
           CAST(unnest(generate_series(min(departure_hour), max(departure_hour))) AS INTEGER)
               AS departure_hour
    FROM calls GROUP BY station
)
SELECT station AS stop_name_normal, departure_hour AS "hour", count(trip_id) AS n_departures,
       count(*) FILTER (route_type = 0) AS n_tram,
       count(*) FILTER (route_type = 3) AS n_bus,
       count(*) FILTER (route_type = 11) AS n_trolleybus,
       n_departures - n_tram - n_bus - n_trolleybus AS n_other,
       count(DISTINCT route_id) AS n_routes,
       row_number() OVER (PARTITION BY station ORDER BY count(trip_id) DESC, departure_hour) = 1
           AS is_peak
FROM hours LEFT JOIN calls_with_repeats USING (station, departure_hour)
GROUP BY station, departure_hour
