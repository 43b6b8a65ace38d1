WITH spellings AS (
    SELECT station, stop_name, count(*) AS n FROM keyed_stops WHERE station IS NOT NULL GROUP BY ALL
),
spreads AS (
    SELECT station,
           max(2 * 6371000 * asin(sqrt(
               pow(sin(radians(a.stop_lat - b.stop_lat) / 2), 2)
               + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
                 * pow(sin(radians(a.stop_lon - b.stop_lon) / 2), 2)
           ))) AS metres
    FROM keyed_stops AS a JOIN keyed_stops AS b USING (station)
    WHERE a.is_positioned AND b.is_positioned
    GROUP BY station
)
SELECT station AS stop_name_normal, first(stop_name ORDER BY n DESC, stop_name) AS display_name,
       CAST(sum(n) AS BIGINT) AS n_stops, count(*) AS n_spellings, max(metres) AS spread_m
FROM spellings LEFT JOIN spreads USING (station)
GROUP BY station
