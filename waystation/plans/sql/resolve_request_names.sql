SELECT request_id, a.station AS start_station, b.station AS end_station,
       CASE WHEN a.station IS NULL THEN 'unknown_start'
            WHEN b.station IS NULL THEN 'unknown_end'
            WHEN hour_filter < 0 OR hour_filter > 99 THEN 'bad_hour'
            WHEN a.station <> start_stop OR b.station <> end_stop THEN 'repaired'
            ELSE 'ok'
       END AS status
FROM journeys
LEFT JOIN stations AS a ON a.station =
    lower(regexp_replace(strip_accents(start_stop), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
LEFT JOIN stations AS b ON b.station =
    lower(regexp_replace(strip_accents(end_stop), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
