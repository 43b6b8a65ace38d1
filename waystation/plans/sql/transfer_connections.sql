SELECT * EXCLUDE (routes_differ, in_hour)
FROM leg_pairs
WHERE routes_differ AND in_hour
