SELECT request_id, departs.shown AS departure, arrives.shown AS arrival, trip_id, route_number,
       trip_headsign AS destination
FROM journeys
JOIN rides ON from_station = start_stop AND to_station = end_stop
JOIN running ON running.service_id = rides.service_id AND service_date = travel_date
JOIN clock AS departs ON departs.secs = departure_secs
JOIN clock AS arrives ON arrives.secs = arrival_secs
WHERE arrival_secs >= departure_secs AND departure_hour >= coalesce(hour_filter, 0)
QUALIFY row_number() OVER (
    PARTITION BY request_id ORDER BY arrival_secs, departure_secs DESC, trip_id
) = 1
