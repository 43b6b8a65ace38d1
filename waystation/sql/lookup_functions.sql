CREATE OR REPLACE TEMPORARY FUNCTION {prefix}stop_modes(station STRING, at_hour INT DEFAULT NULL)
RETURNS TABLE (route_id STRING, route_number STRING, mode STRING, destination STRING)
COMMENT 'The routes and modes that serve a station, all day or in one hour.'
RETURN
  SELECT DISTINCT route_id, route_number, mode, route_desc
  FROM {prefix}calls
  WHERE stop_name_normal = station AND (at_hour IS NULL OR departure_hour = at_hour);

CREATE OR REPLACE TEMPORARY FUNCTION {prefix}timetable(
  station STRING, route STRING DEFAULT NULL, at_hour INT DEFAULT NULL
)
RETURNS TABLE (time STRING, route_no STRING, destination STRING)
COMMENT 'What leaves a station, optionally for one route number and one hour.'
RETURN
  SELECT time, route_number, trip_headsign
  FROM {prefix}calls
  WHERE stop_name_normal = station
    AND (route IS NULL OR route_number = route)
    AND (at_hour IS NULL OR departure_hour = at_hour);

CREATE OR REPLACE TEMPORARY FUNCTION {prefix}route_stops(route STRING, direction INT DEFAULT NULL)
RETURNS TABLE (stop_sequence INT, stop_name STRING)
COMMENT 'The stops of the first listed trip of a route number, by default in direction 0.'
RETURN
  WITH first_trip AS (
    SELECT min(struct(trip_ord, trip_id)).trip_id AS trip_id
    FROM {prefix}trips JOIN {prefix}routes USING (route_id)
    WHERE route_short_name = route AND direction_id = nvl(direction, 0)
  )
  SELECT stop_sequence, stop_name
  FROM first_trip JOIN {prefix}stop_times USING (trip_id) JOIN {prefix}stops USING (stop_id);

CREATE OR REPLACE TEMPORARY FUNCTION {prefix}route_frequency(
  route STRING, station STRING, start_hour INT DEFAULT NULL, end_hour INT DEFAULT NULL
)
RETURNS TABLE (direction_id INT, n_departures BIGINT, avg_headway_min DOUBLE)
COMMENT 'The average headway of a route number at a station, by default in the morning peak.'
RETURN
  WITH times AS (
    SELECT DISTINCT direction_id, departure_secs AS secs
    FROM {prefix}calls
    WHERE route_number = route AND stop_name_normal = station
      AND departure_hour >= nvl(start_hour, {peak_start})
      AND departure_hour < nvl(end_hour, {peak_end})
  )
  SELECT direction_id, count(*), try_divide((max(secs) - min(secs)) / 60, count(*) - 1)
  FROM times
  GROUP BY direction_id;

CREATE OR REPLACE TEMPORARY FUNCTION {prefix}service_span(route STRING, direction INT DEFAULT NULL)
RETURNS TABLE (first_departure STRING, last_departure STRING, active_hours DOUBLE)
COMMENT 'When the first and last trips of a route number set off, by default in direction 0.'
RETURN
  WITH starts AS (
    SELECT min_by(time, stop_sequence) AS time, min_by(departure_secs, stop_sequence) AS secs
    FROM {prefix}routes
    JOIN {prefix}trips USING (route_id)
    JOIN {prefix}stop_times USING (trip_id)
    WHERE route_short_name = route AND direction_id = nvl(direction, 0)
    GROUP BY trip_id
  )
  SELECT min(time), max(time), (max(secs) - min(secs)) / 3600
  FROM starts
  HAVING count(secs) > 0;

CREATE OR REPLACE TEMPORARY FUNCTION {prefix}direct_connections(
  start_stop STRING, end_stop STRING, at_hour INT DEFAULT NULL
)
RETURNS TABLE (route_number STRING, mode STRING, destination STRING)
COMMENT 'The routes from one station to another without a change. The hour is that of leaving.'
RETURN
  WITH boardings AS (
    SELECT trip_id, stop_sequence, route_id, route_number, mode, trip_headsign
    FROM {prefix}calls
    WHERE stop_name_normal = start_stop AND (at_hour IS NULL OR departure_hour = at_hour)
  ),
  alightings AS (
    SELECT trip_id, max(stop_sequence) AS alights
    FROM {prefix}stop_times JOIN {prefix}stops USING (stop_id)
    WHERE stop_name_normal = end_stop
    GROUP BY trip_id
  )
  SELECT route_number, mode, trip_headsign
  FROM boardings JOIN alightings USING (trip_id)
  WHERE stop_sequence < alights
  GROUP BY route_id, route_number, mode, trip_headsign;

-- Both legs are reduced to routes before they meet, so a hub pairs no trips.
CREATE OR REPLACE TEMPORARY FUNCTION {prefix}transfer_connections(
  start_stop STRING, end_stop STRING, at_hour INT DEFAULT NULL
)
RETURNS TABLE (
  first_route STRING, first_route_destination STRING, transfer_station STRING,
  second_route STRING, second_route_destination STRING
)
COMMENT 'The pairs of routes from one station to another with one change, at whatever time.'
RETURN
  WITH boardings AS (
    SELECT trip_id, min(stop_sequence) AS boards
    FROM {prefix}stop_times JOIN {prefix}stops USING (stop_id)
    WHERE stop_name_normal = start_stop AND (at_hour IS NULL OR departure_hour = at_hour)
    GROUP BY trip_id
  ),
  alightings AS (
    SELECT trip_id, max(stop_sequence) AS alights
    FROM {prefix}stop_times JOIN {prefix}stops USING (stop_id)
    WHERE stop_name_normal = end_stop
    GROUP BY trip_id
  ),
  first_legs AS (
    SELECT DISTINCT stop_name_normal, stop_name, route_id, route_number, trip_headsign
    FROM boardings JOIN {prefix}calls USING (trip_id)
    WHERE stop_sequence > boards
  ),
  second_legs AS (
    SELECT DISTINCT stop_name_normal, route_id, route_number, trip_headsign
    FROM alightings JOIN {prefix}calls USING (trip_id)
    WHERE stop_sequence < alights
  )
  SELECT DISTINCT a.route_number, a.trip_headsign, a.stop_name, b.route_number, b.trip_headsign
  FROM first_legs AS a JOIN second_legs AS b USING (stop_name_normal)
  WHERE a.route_id != b.route_id;
