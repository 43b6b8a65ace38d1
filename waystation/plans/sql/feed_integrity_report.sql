SELECT 'call_unknown_trip' AS "rule", trip_id AS id, count(*) AS n_rows
FROM stop_times ANTI JOIN trips USING (trip_id) GROUP BY trip_id
UNION ALL
SELECT 'call_unknown_stop', trip_id, count(*)
FROM stop_times ANTI JOIN stops USING (stop_id) GROUP BY trip_id
UNION ALL
SELECT 'call_repeated', trip_id, count(*) - count(DISTINCT stop_sequence) AS n_copies
FROM stop_times GROUP BY trip_id HAVING n_copies > 0
UNION ALL
SELECT 'trip_unknown_route', trip_id, 1 FROM trips ANTI JOIN routes USING (route_id)
UNION ALL
SELECT 'trip_unknown_service', trip_id, 1
FROM trips ANTI JOIN calendar USING (service_id) ANTI JOIN calendar_dates USING (service_id)
UNION ALL
SELECT 'trip_too_short', trip_id, 1
FROM trips LEFT JOIN stop_times USING (trip_id)
GROUP BY trip_id HAVING count(DISTINCT stop_sequence) < 2
UNION ALL
SELECT 'route_without_trips', route_id, 1 FROM routes ANTI JOIN trips USING (route_id)
UNION ALL
SELECT 'stop_unnamed', stop_id, 1 FROM stops WHERE stop_name IS NULL
UNION ALL
SELECT 'stop_unused', stop_id, 1
FROM stops ANTI JOIN stop_times USING (stop_id) WHERE coalesce(location_type, 0) = 0
UNION ALL
SELECT 'stop_unknown_parent', stop_id, 1
FROM stops WHERE parent_station NOT IN (SELECT stop_id FROM stops)
