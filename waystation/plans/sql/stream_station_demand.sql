SELECT date_trunc('hour', asked_at) AS window_start, station, count(*) AS n_requests,
       count(*) FILTER (received_at > asked_at + INTERVAL 10 MINUTES) AS n_late
FROM journeys LEFT JOIN stations ON station = start_stop
GROUP BY ALL
