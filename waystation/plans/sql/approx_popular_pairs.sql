SELECT start_stop, end_stop, count(*) AS est_requests,
       CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM journeys
WHERE start_stop IS NOT NULL AND end_stop IS NOT NULL
GROUP BY start_stop, end_stop
QUALIFY est_requests >= 0.005 * n_total
