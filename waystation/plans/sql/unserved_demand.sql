WITH served AS (SELECT DISTINCT from_station, to_station, route_id FROM rides),
unserved AS (
    SELECT start_stop, end_stop, count(*) AS n_requests, count(DISTINCT rider_id) AS n_riders
    FROM journeys ANTI JOIN served ON from_station = start_stop AND to_station = end_stop
    WHERE start_stop <> end_stop
      AND start_stop IN (SELECT station FROM calls) AND end_stop IN (SELECT station FROM calls)
    GROUP BY start_stop, end_stop
),
changes AS (
    SELECT start_stop, end_stop, count(DISTINCT a.to_station) AS n_stations
    FROM unserved
    JOIN served AS a ON a.from_station = start_stop
    JOIN served AS b ON b.from_station = a.to_station AND b.to_station = end_stop
    WHERE a.route_id <> b.route_id
    GROUP BY start_stop, end_stop
)
SELECT unserved.*, coalesce(n_stations, 0) AS n_transfer_stations
FROM unserved LEFT JOIN changes USING (start_stop, end_stop)
