WITH decided AS (
    SELECT request_id,
           CASE WHEN request_id IN (
                    SELECT request_id FROM leg_pairs WHERE routes_differ AND in_hour
                ) THEN 'transfer'
                WHEN request_id NOT IN (SELECT request_id FROM leg_pairs WHERE in_hour) THEN 'none'
                WHEN request_id IN (SELECT request_id FROM direct_rows) THEN 'fallback_direct'
                WHEN request_id IN (SELECT request_id FROM leg_pairs WHERE routes_differ)
                    THEN 'fallback_transfer'
                ELSE 'same_route_only'
           END AS status
    FROM journeys
)
SELECT request_id, status, "mode", route_number AS first_route,
       trip_headsign AS first_route_destination
FROM decided JOIN direct_rows USING (request_id)
WHERE status = 'fallback_direct'
UNION ALL BY NAME
SELECT * EXCLUDE (routes_differ, in_hour)
FROM decided JOIN leg_pairs USING (request_id)
WHERE routes_differ AND (status = 'fallback_transfer' OR (status = 'transfer' AND in_hour))
UNION ALL BY NAME
SELECT * FROM decided WHERE status IN ('none', 'same_route_only')
