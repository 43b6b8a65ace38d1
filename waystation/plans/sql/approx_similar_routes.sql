WITH served AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS n_stations
    FROM (SELECT DISTINCT route_id, station FROM calls)
)
SELECT a.route_id AS route_a, b.route_id AS route_b,
       count(*) / (max(a.n_stations) + max(b.n_stations) - count(*)) AS similarity
FROM served AS a JOIN served AS b USING (station)
WHERE a.route_id < b.route_id
GROUP BY a.route_id, b.route_id
HAVING similarity >= 0.6
