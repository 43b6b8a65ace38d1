SELECT DISTINCT station AS stop_name_normal, route_id, route_number, "mode",
       route_desc AS destination
FROM calls_with_repeats
