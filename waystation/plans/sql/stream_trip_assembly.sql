SELECT trip_id, count(*) AS n_calls,
       string_agg(coalesce(stop_id, '?'), '>' ORDER BY stop_sequence) AS stop_ids,
       first(departure_text ORDER BY stop_sequence) AS first_departure,
       last(departure_text ORDER BY stop_sequence) AS last_departure
FROM (SELECT DISTINCT * FROM timed_rows)
GROUP BY trip_id
