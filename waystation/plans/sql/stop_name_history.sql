WITH rows_in_runs AS (
    SELECT *,
           step - row_number() OVER (PARTITION BY feed_id, stop_id, stop_name ORDER BY step) AS run
    FROM release_stops JOIN complete USING (feed_id, release_no)
)
SELECT feed_id, stop_id, min(release_no) AS from_release, max(release_no) AS to_release, stop_name,
       bool_or(is_newest) AS is_current
FROM rows_in_runs
GROUP BY feed_id, stop_id, stop_name, run
