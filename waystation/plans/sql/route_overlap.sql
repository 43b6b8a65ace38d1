WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY route_id) AS n_links
    FROM (SELECT DISTINCT route_id, from_station, to_station FROM hops)
)
SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS n_shared,
       count(*) / max(a.n_links) AS share_a, count(*) / max(b.n_links) AS share_b
FROM links AS a JOIN links AS b USING (from_station, to_station)
WHERE a.route_id < b.route_id
GROUP BY a.route_id, b.route_id
