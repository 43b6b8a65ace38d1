WITH RECURSIVE waves(n_rides, frontier, seen) AS (
    SELECT 0, [station], [station] FROM hub
    UNION ALL
    SELECT n_rides + 1, list(DISTINCT to_station), seen || list(DISTINCT to_station)
    FROM (SELECT n_rides, seen, unnest(frontier) AS from_station FROM waves)
    JOIN reach USING (from_station)
    WHERE NOT list_contains(seen, to_station)
    GROUP BY n_rides, seen
)
SELECT station AS stop_name_normal, n_rides
FROM (SELECT DISTINCT station FROM calls)
LEFT JOIN (SELECT unnest(frontier) AS station, n_rides FROM waves) USING (station)
