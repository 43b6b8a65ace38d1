WITH route_stations AS (
    SELECT *, count(*) OVER (PARTITION BY station) = 1 AS is_alone
    FROM (SELECT DISTINCT route_id, station FROM calls)
),
route_pairs AS (
    SELECT *, count(*) OVER (PARTITION BY start_stop, end_stop) = 1 AS is_alone
    FROM (SELECT DISTINCT route_id, from_station AS start_stop, to_station AS end_stop FROM rides)
    WHERE start_stop <> end_stop
)
SELECT route_id, count(*) FILTER (is_alone) AS n_stations_lost,
       (SELECT count(*) FROM route_pairs AS p WHERE p.route_id = s.route_id) AS n_pairs,
       (SELECT count(*) FROM route_pairs AS p WHERE p.route_id = s.route_id AND p.is_alone)
           AS n_pairs_lost,
       (SELECT count(*) FROM route_pairs AS p JOIN journeys USING (start_stop, end_stop)
        WHERE p.route_id = s.route_id AND p.is_alone) AS n_requests_lost
FROM route_stations AS s
GROUP BY route_id
