WITH runs AS (SELECT * FROM routed_trips JOIN running USING (service_id)),
period AS (
    SELECT route_id,
           CAST(unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY))
                AS DATE) AS service_date
    FROM runs GROUP BY route_id
)
SELECT route_id, service_date, count(trip_id) AS n_trips,
       median(count(trip_id)) OVER (PARTITION BY route_id, isodow(service_date)) AS usual_trips
FROM period LEFT JOIN runs USING (route_id, service_date)
GROUP BY route_id, service_date
QUALIFY n_trips < 0.5 * usual_trips
