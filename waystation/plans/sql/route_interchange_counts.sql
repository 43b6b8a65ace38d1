WITH served AS (SELECT DISTINCT route_id, station FROM calls)
SELECT a.route_id, count(DISTINCT station) AS n_stations,
       count(DISTINCT station) FILTER (a.route_id <> b.route_id) AS n_interchanges,
       count(DISTINCT b.route_id) - 1 AS n_routes_met
FROM served AS a JOIN served AS b USING (station)
GROUP BY a.route_id
