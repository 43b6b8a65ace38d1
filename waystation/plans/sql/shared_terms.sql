WITH
-- Every second of the clock, with its padded text and the two ways to write it.
clock AS (
    SELECT CAST(secs AS INTEGER) AS secs,
           printf('%02d:%02d:%02d', secs // 3600, secs // 60 % 60, secs % 60) AS shown
    FROM range(360000) AS seconds(secs)
),
valid_times AS (
    SELECT shown AS written, * FROM clock
    UNION ALL
    SELECT shown[2:], * FROM clock WHERE secs < 36000
),
timed_rows AS (
    SELECT stop_times.*, arrives.secs AS arrival_secs, departs.secs AS departure_secs,
           departs.shown AS departure_text, departs.secs // 3600 AS departure_hour
    FROM stop_times
    LEFT JOIN valid_times AS arrives ON arrives.written = arrival_time
    LEFT JOIN valid_times AS departs ON departs.written = departure_time
),
keyed_stops AS (
    SELECT *,
           lower(regexp_replace(strip_accents(stop_name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
               AS station,
           abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND (stop_lat <> 0 OR stop_lon <> 0)
               AS is_positioned
    FROM stops
),
stations AS (SELECT DISTINCT station FROM keyed_stops WHERE station IS NOT NULL),
moded_routes AS (
    SELECT *, route_short_name AS route_number,
           CASE route_type WHEN 0 THEN 'tram' WHEN 3 THEN 'bus' WHEN 11 THEN 'trolleybus'
                ELSE CAST(route_type AS VARCHAR) END AS "mode"
    FROM routes
),
routed_trips AS (SELECT * FROM trips JOIN moded_routes USING (route_id)),
calls_with_repeats AS (
    SELECT *
    FROM timed_rows
    JOIN routed_trips USING (trip_id)
    JOIN (SELECT stop_id, stop_name, station FROM keyed_stops) USING (stop_id)
    WHERE station IS NOT NULL
),
calls AS (SELECT DISTINCT * EXCLUDE (route_desc, route_long_name) FROM calls_with_repeats),
hub AS (SELECT station FROM calls GROUP BY station ORDER BY count(*) DESC, station LIMIT 1),
hops AS (
    SELECT route_id, station AS from_station, lead(station) OVER along AS to_station,
           lead(arrival_secs) OVER along - departure_secs AS secs
    FROM calls
    WINDOW along AS (PARTITION BY trip_id ORDER BY stop_sequence)
    QUALIFY from_station <> to_station
),
rides AS (
    SELECT a.trip_id, a.route_id, a.route_number, a."mode", a.trip_headsign, a.service_id,
           a.station AS from_station, a.departure_secs, a.departure_hour,
           b.station AS to_station, b.stop_name AS to_name, b.arrival_secs
    FROM calls AS a
    JOIN calls AS b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence
),
reach AS (SELECT DISTINCT from_station, to_station FROM rides),
trip_starts AS (
    SELECT *
    FROM (
        SELECT trip_id, first(departure_secs ORDER BY stop_sequence) AS start_secs
        FROM timed_rows GROUP BY trip_id
    )
    JOIN routed_trips USING (trip_id)
    WHERE start_secs IS NOT NULL AND route_number IS NOT NULL AND direction_id IS NOT NULL
),
trip_extents AS (
    SELECT *
    FROM (
        SELECT trip_id,
               arg_min(departure_secs, stop_sequence) AS start_secs,
               arg_max(departure_secs, stop_sequence) AS end_secs,
               max(shape_dist_traveled) - min(shape_dist_traveled) AS metres
        FROM timed_rows GROUP BY trip_id
    )
    JOIN routed_trips USING (trip_id)
),
representatives AS (
    SELECT route_number, direction_id, arg_min(trip_id, trip_ord) AS trip_id
    FROM routed_trips
    WHERE route_number IS NOT NULL AND direction_id IS NOT NULL
    GROUP BY ALL
),

-- The calendar.
readable_dates AS (
    SELECT DISTINCT written, CAST(try_strptime(written, '%Y%m%d') AS DATE) AS day
    FROM (
        SELECT unnest([start_date, end_date]) AS written FROM calendar
        UNION SELECT "date" FROM calendar_dates
    )
    WHERE regexp_full_match(written, '[0-9]{8}') AND day IS NOT NULL
),
exceptions AS (SELECT * FROM calendar_dates JOIN readable_dates ON written = "date"),
running AS (
    SELECT service_id, CAST(moment AS DATE) AS service_date
    FROM (
        SELECT calendar.*, unnest(generate_series(opens.day, closes.day, INTERVAL 1 DAY)) AS moment
        FROM calendar
        JOIN readable_dates AS opens ON opens.written = start_date
        JOIN readable_dates AS closes ON closes.written = end_date
    )
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(moment)] = 1
    UNION SELECT service_id, day FROM exceptions WHERE exception_type = 1
    EXCEPT SELECT service_id, day FROM exceptions WHERE exception_type = 2
),

-- Requests, and the legs that serve journeys. in_hour says whether one leaves in the asked hour.
lookups AS (SELECT DISTINCT * FROM lookup_requests),
journeys AS (SELECT DISTINCT * FROM journey_requests),
legs AS (
    SELECT from_station, to_station, to_name, route_id, route_number, "mode", trip_headsign,
           list(DISTINCT departure_hour) AS hours
    FROM rides GROUP BY ALL
),
direct_rows AS (
    SELECT request_id, route_id, route_number, "mode", trip_headsign,
           bool_or(hour_filter IS NULL OR list_contains(hours, hour_filter)) AS in_hour
    FROM journeys JOIN legs ON from_station = start_stop AND to_station = end_stop
    GROUP BY ALL
),
leg_pairs AS (
    SELECT request_id, a.route_number AS first_route, a.trip_headsign AS first_route_destination,
           a.to_name AS transfer_station, b.route_number AS second_route,
           b.trip_headsign AS second_route_destination, a.route_id <> b.route_id AS routes_differ,
           bool_or(hour_filter IS NULL OR list_contains(a.hours, hour_filter)) AS in_hour
    FROM journeys
    JOIN legs AS a ON a.from_station = start_stop
    JOIN legs AS b ON b.from_station = a.to_station AND b.to_station = end_stop
    GROUP BY ALL
),

-- Raw releases.
file_layouts(file_name, needed, key_columns, integer_column) AS (
    VALUES
        ('routes.txt', ['route_id', 'route_short_name', 'route_type'], ['route_id'], 'route_type'),
        ('trips.txt', ['route_id', 'trip_id'], ['trip_id'], 'direction_id'),
        ('stops.txt', ['stop_id', 'stop_name'], ['stop_id'], NULL),
        ('stop_times.txt', ['departure_time', 'stop_id', 'stop_sequence', 'trip_id'],
            ['trip_id', 'stop_sequence'], 'stop_sequence')
),
raw_lines AS (
    SELECT feed_id, release_no, file_name, unnest(lines) AS line,
           CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM (SELECT DISTINCT * FROM feed_files)
    )
),
split_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN [
               nullif(IF(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw), '')
               FOR raw IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ] END AS fields
    FROM raw_lines
),
headers AS (
    SELECT * EXCLUDE (line, line_no, fields), fields AS header,
           [name FOR name IN needed IF list_contains(fields, name) IS NOT TRUE] AS absent
    FROM split_lines JOIN file_layouts USING (file_name)
    WHERE line_no = 1
),
complete AS (
    SELECT feed_id, release_no,
           row_number() OVER in_order AS step, lag(release_no) OVER in_order AS previous_release,
           lead(release_no) OVER in_order IS NULL AS is_newest
    FROM headers
    WHERE len(absent) = 0
    GROUP BY feed_id, release_no HAVING count(*) = 4
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY release_no)
),
checked_records AS (
    SELECT feed_id, release_no, file_name, line_no, line,
           fields[list_position(header, key_columns[1])] AS id,
           TRY_CAST(fields[list_position(header, integer_column)] AS INTEGER) AS number,
           fields[list_position(header, 'route_id')] AS route_id,
           fields[list_position(header, 'route_short_name')] AS route_number,
           fields[list_position(header, 'service_id')] AS service_id,
           fields[list_position(header, 'trip_headsign')] AS trip_headsign,
           fields[list_position(header, 'stop_id')] AS stop_id,
           fields[list_position(header, 'stop_name')] AS stop_name,
           fields[list_position(header, 'departure_time')] AS departure_time,
           CASE WHEN fields IS NULL OR len(fields) <> len(header) THEN 'malformed'
                WHEN id IS NULL OR fields[list_position(header, key_columns[-1])] IS NULL
                    THEN 'empty_key'
                WHEN NOT regexp_full_match(
                    fields[list_position(header, integer_column)], '[0-9]{1,9}') THEN 'bad_integer'
           END AS fault
    FROM split_lines JOIN headers USING (feed_id, release_no, file_name)
    WHERE len(absent) = 0 AND line_no > 1 AND line <> ''
),
parsed_records AS (
    SELECT *, coalesce(fault, IF(row_number() OVER same_key > 1, 'repeated_key', NULL)) AS reason
    FROM checked_records
    WINDOW same_key AS (
        PARTITION BY feed_id, release_no, file_name, fault, id,
                     IF(file_name = 'stop_times.txt', number, NULL)
        ORDER BY line_no
    )
),
accepted AS (
    SELECT * FROM parsed_records JOIN complete USING (feed_id, release_no) WHERE reason IS NULL
),
release_routes AS (
    SELECT feed_id, release_no, route_id, route_number, number AS route_type
    FROM accepted WHERE file_name = 'routes.txt'
),
release_trips AS (
    SELECT feed_id, release_no, id AS trip_id, route_id, service_id, trip_headsign,
           number AS direction_id
    FROM accepted WHERE file_name = 'trips.txt'
),
release_stops AS (
    SELECT feed_id, release_no, stop_id, stop_name FROM accepted WHERE file_name = 'stops.txt'
),
release_stop_times AS (
    SELECT feed_id, release_no, id AS trip_id, number AS stop_sequence, stop_id,
           shown AS departure_time
    FROM accepted LEFT JOIN valid_times ON written = accepted.departure_time
    WHERE file_name = 'stop_times.txt'
)
