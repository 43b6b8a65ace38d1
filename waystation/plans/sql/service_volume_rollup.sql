SELECT CASE grouping(agency_id, "mode", route_id)
           WHEN 0 THEN 'route' WHEN 1 THEN 'mode' WHEN 3 THEN 'agency' ELSE 'network'
       END AS "level",
       agency_id, "mode", route_id, count(*) AS n_runs,
       sum(greatest(coalesce(end_secs - start_secs, 0), 0)) / 3600 AS vehicle_hours,
       sum(coalesce(metres, 0)) / 1000 AS vehicle_km
FROM trip_extents JOIN running USING (service_id)
GROUP BY ROLLUP (agency_id, "mode", route_id)
HAVING count(*) > 0
