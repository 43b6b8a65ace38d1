WITH segments AS (
    SELECT DISTINCT route_id, least(here, next)[1] AS x1, least(here, next)[2] AS y1,
           greatest(here, next)[1] AS x2, greatest(here, next)[2] AS y2
    FROM (
        SELECT route_id, [stop_lon, stop_lat] AS here,
               lead(here) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS next
        FROM calls JOIN keyed_stops USING (stop_id)
        WHERE is_positioned
    )
    WHERE here <> next
),
visits AS (SELECT DISTINCT route_id, station FROM calls),
crossings AS (
    SELECT a.route_id AS route_a, b.route_id AS route_b,
           (b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1) AS side_a1,
           (b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1) AS side_a2,
           (a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1) AS side_b1,
           (a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1) AS side_b2,
           side_a1 / (side_a1 - side_a2) AS along,
           [a.x1 + along * (a.x2 - a.x1), a.y1 + along * (a.y2 - a.y1)] AS spot
    FROM segments AS a
    JOIN segments AS b ON a.x1 <= b.x2 AND b.x1 <= a.x2
    WHERE route_a < route_b
      AND sign(side_a1) * sign(side_a2) < 0 AND sign(side_b1) * sign(side_b2) < 0
)
SELECT route_a, route_b, count(*) AS n_crossings, min(spot)[1] AS lon, min(spot)[2] AS lat
FROM crossings
ANTI JOIN (
    SELECT a.route_id AS route_a, b.route_id AS route_b FROM visits a JOIN visits b USING (station)
) USING (route_a, route_b)
GROUP BY route_a, route_b
