WITH marked AS (
    SELECT *, (asked_at <= lag(asked_at) OVER in_order + INTERVAL 30 MINUTES) IS NOT TRUE AS opens
    FROM journeys
    WHERE rider_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY rider_id ORDER BY asked_at, request_id)
),
numbered AS (
    SELECT *,
           count_if(opens) OVER (PARTITION BY rider_id ORDER BY asked_at, request_id) AS session_no
    FROM marked
)
SELECT rider_id, min(asked_at) AS session_start, max(asked_at) AS session_end,
       count(*) AS n_requests, count(DISTINCT [start_stop, end_stop]) AS n_pairs,
       last(request_id ORDER BY asked_at, request_id) AS last_request_id
FROM numbered
GROUP BY rider_id, session_no
