SELECT journey.request_id AS journey_id, lookup.request_id AS lookup_id, journey.rider_id,
       CASE WHEN NOT is_timely THEN 'untimely' WHEN lookup_id IS NULL THEN 'alone' ELSE 'paired'
       END AS status,
       kind AS lookup_kind,
       CAST((epoch_us(lookup.asked_at) - epoch_us(journey.asked_at)) // 1000000 AS INTEGER)
           AS gap_secs
FROM (
    SELECT *, received_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOURS AS is_timely,
           IF(is_timely, rider_id, NULL) AS timely_rider
    FROM journeys
) AS journey
LEFT JOIN (
    FROM lookups WHERE received_at BETWEEN asked_at AND asked_at + INTERVAL 24 HOURS
) AS lookup
    ON lookup.rider_id = timely_rider
    AND lookup.asked_at BETWEEN journey.asked_at AND journey.asked_at + INTERVAL 15 MINUTES
