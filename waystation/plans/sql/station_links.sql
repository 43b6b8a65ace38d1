SELECT from_station, to_station, count(*) AS n_hops, count(DISTINCT route_id) AS n_routes,
       min(secs) FILTER (secs >= 0) AS min_secs,
       median(secs) FILTER (secs >= 0) AS median_secs,
       max(secs) FILTER (secs >= 0) AS max_secs
FROM hops
GROUP BY from_station, to_station
