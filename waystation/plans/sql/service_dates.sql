SELECT service_id, service_date, count(trip_id) AS n_trips
FROM running LEFT JOIN trips USING (service_id)
GROUP BY service_id, service_date
