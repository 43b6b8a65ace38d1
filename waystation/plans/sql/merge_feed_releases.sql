WITH rows_in_runs AS (
    SELECT *, step - row_number() OVER (
                  PARTITION BY feed_id, trip_id, stop_sequence, stop_id, departure_time
                  ORDER BY step
              ) AS run
    FROM release_stop_times JOIN complete USING (feed_id, release_no)
)
SELECT feed_id, trip_id, stop_sequence, stop_id, departure_time, max(r.release_no) AS release_no,
       min(r.release_no) AS since_release
FROM rows_in_runs AS r
GROUP BY feed_id, trip_id, stop_sequence, stop_id, departure_time, run
HAVING bool_or(is_newest)
