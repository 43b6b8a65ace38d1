SELECT station AS stop_name_normal, route_number, direction_id, service_id,
       departure_hour AS "hour",
       array_to_string(list_sort(list(DISTINCT departure_text[4:5])), ' ') AS "minutes"
FROM calls
WHERE route_number IS NOT NULL AND departure_secs IS NOT NULL
GROUP BY ALL
