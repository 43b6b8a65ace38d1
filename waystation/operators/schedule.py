"""Schedule lookups: routes serving a station, station timetables and route stop lists.

Each lookup has a network-wide form and a form that takes a request table. Station names in
requests must already be normalised. Results combine all service days.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    expr,
    monotonically_increasing_id,
    struct,
)

from waystation.feed import STOP_LIST, Feed, beside_trips, stations_along, trip_pieces
from waystation.functions.clock import MAX_CLOCK_SECS, format_time_secs
from waystation.functions.hours import admits_hour, collect_hours, merge_hours
from waystation.functions.modes import mode_name
from waystation.operators.boardings import boarding_hours
from waystation.operators.requests import deduplicate_requests, join_station_requests
from waystation.operators.skew import (
    find_hot_keys,
    add_distributed_row_number,
    aggregate_for_skew_join,
    explode_copies,
)
from waystation.sources.csv_feed import FeedSource, as_feed
from waystation.sources.scratch import materialize

# A line is the rider-facing route: all routes with the same number, in one direction.
LINE_KEY = ["route_number", "direction_id"]

# A station with more stop times than this is a hot key and uses distributed row numbering.
HOT_STATION_ROWS = 250_000

_LAST_HOUR = MAX_CLOCK_SECS // 3600 - 1
_TIMES_PER_LIST = 1024


def first_trip_in_file() -> Column:
    """Aggregate to the id of the trip with the lowest ``trip_ord``, falling back to lowest id."""
    return expr("min(struct(trip_ord, trip_id)).trip_id")


def joined_stop_times(feed: FeedSource) -> DataFrame:
    """Denormalise the feed to one row per stop time whose trip, route and stop exist.

    ``is_first_trip`` marks the first trip in file order for each route and direction. Stop times
    are shuffled in chunks (see `trip_pieces`), and stops are looked up once per distinct stop list.
    """
    feed = as_feed(feed)
    first_trips = (
        feed.trips.groupBy("route_id", "direction_id")
        .agg(first_trip_in_file().alias("trip_id"))
        .groupBy("route_id")
        .agg(expr("collect_list(trip_id) AS first_trips"))
    )
    trips = feed.trips.join(
        feed.routes.join(first_trips, "route_id"), "route_id"
    ).selectExpr(
        "trip_id",
        """struct(route_id, route_short_name, route_type, route_desc, service_id, trip_headsign,
                  direction_id, array_contains(first_trips, trip_id) AS is_first) AS trip""",
    )
    # Chunk boundaries depend on how the input is read. Materialize so both uses see the same ones.
    trip_chunks = materialize(
        trip_pieces(feed.stop_times, "stop_id", "departure_secs", distinct=False)
        .selectExpr(
            "*", "to_json(stop_id) AS stops", "array_min(departure_secs) AS start"
        )
        .selectExpr("*", "transform(departure_secs, secs -> secs - start) AS elapsed")
        .drop("stop_id", "departure_secs")
    )
    stops = feed.stops.selectExpr(
        "stop_id", "struct(stop_id, stop_name, stop_name_normal) station"
    )
    return (
        beside_trips(trip_chunks.selectExpr("* EXCEPT (stops)", STOP_LIST), trips)
        .withColumn("trip", expr("collect_list(trip) OVER (PARTITION BY trip_id)"))
        .join(stations_along(trip_chunks, stops), "stop_list")
        .selectExpr("*", "inline(trip)")
        .selectExpr(
            "*", "explode(arrays_zip(stop_sequence, stations, elapsed)) AS halt"
        )
        .filter("halt.stations IS NOT NULL")
        .selectExpr(
            "* EXCEPT (stop_sequence)",
            "halt.stop_sequence",
            "halt.stations.*",
            "start + halt.elapsed AS departure_secs",
        )
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "stop_name",
            "stop_name_normal",
            format_time_secs("departure_secs").alias("departure_time"),
            "departure_secs",
            "route_id",
            "route_short_name",
            "route_type",
            "route_desc",
            "service_id",
            "trip_headsign",
            "direction_id",
            expr("is_first IS TRUE AS is_first_trip"),
        )
    )


def stop_modes_network(feed: FeedSource) -> DataFrame:
    """Return the routes serving each station, with their mode and description."""
    return _routes_serving(as_feed(feed).call_counts(), "stop_name_normal")


def stop_modes(feed: FeedSource, requests: DataFrame) -> DataFrame:
    """Return the routes serving each request's ``stop_name``, applying ``hour_filter`` if set."""
    unique_requests = deduplicate_requests(
        requests, "stop_name AS stop_name_normal", "hour_filter"
    )
    feed = as_feed(feed).at_stations(requests.select("stop_name"))
    stop_hours_expr = "inline(arrays_zip(from_json(stops, 'array<string>'), hours)) AS (stop_id, hours)"
    route_hours = (
        boarding_hours(feed)
        .selectExpr("route_id", stop_hours_expr)
        .join(feed.named_stops, "stop_id")
        .groupBy("stop_name_normal", "route_id")
        .agg(merge_hours("hours").alias("hours"))
        .selectExpr(
            "*", f"explode(array(NULL) || sequence(0, {_LAST_HOUR})) AS departure_hour"
        )
        .filter(admits_hour("hours", "departure_hour"))
    )
    matched = join_station_requests(
        route_hours, unique_requests, {"hour_filter": "departure_hour"}
    )
    matched_routes = (
        matched.select("request_id", "route_id")
        .distinct()
        .join(feed.routes, "route_id")
    )
    return _routes_serving(matched_routes, "request_id")


def timetable_network(feed: FeedSource, hot_rows: int = HOT_STATION_ROWS) -> DataFrame:
    """Return each station's departures, numbered by time, route number and destination."""
    return _number_departures(
        as_feed(feed),
        "stop_name_normal",
        lambda feed_subset: feed_subset.calls,
        hot_rows,
    )


def timetable(
    feed: FeedSource, requests: DataFrame, hot_rows: int = HOT_STATION_ROWS
) -> DataFrame:
    """Return the numbered departures at each request's ``stop_name``.

    Departures are filtered by the request's ``route_number`` and ``hour_filter`` when non-null.
    """
    unique_requests = deduplicate_requests(
        requests,
        "stop_name AS stop_name_normal",
        "string(route_number) AS route_number",
        "hour_filter",
    )
    feed = as_feed(feed).at_stations(requests.select("stop_name"))
    get_departures = partial(
        _match_requested_departures,
        lists=_build_departure_lists(feed),
        asked=unique_requests,
    )
    return _number_departures(feed, "request_id", get_departures, hot_rows)


def representative_trips(feed: Feed) -> DataFrame:
    """Return the first ``trip_id`` in file order for each ``route_number`` and ``direction_id``."""
    return (
        filter_numbered_trips(feed)
        .groupBy(*LINE_KEY)
        .agg(first_trip_in_file().alias("trip_id"))
    )


def filter_numbered_trips(feed: Feed) -> DataFrame:
    """Return the trips that can be requested: those with a ``route_number`` and a direction."""
    trips = feed.routed_trips.withColumnRenamed("route_short_name", "route_number")
    return trips.filter("route_number IS NOT NULL AND direction_id IS NOT NULL")


def route_stops_network(feed: FeedSource) -> DataFrame:
    """Return the stops of the first trip in file order for each route number and direction.

    That trip is used even if it covers only part of the route; use `build_master_stop_lists` to
    get all stations.
    """
    feed = as_feed(feed)
    return _build_stop_lists(feed, representative_trips(feed))


def route_stops(feed: FeedSource, requests: DataFrame) -> DataFrame:
    """Return the stops for each request's ``route_number`` and ``direction_id`` (0 if null)."""
    feed = as_feed(feed)
    line_requests = prepare_line_requests(requests)
    stop_lists = _build_stop_lists(
        feed,
        representative_trips(feed).join(
            aggregate_for_skew_join(line_requests, LINE_KEY), LINE_KEY
        ),
    )
    return line_requests.join(stop_lists, LINE_KEY).select(
        "request_id", "position", "stop_sequence", "stop_name"
    )


def prepare_line_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests for a route number and direction, defaulting the direction to 0."""
    return deduplicate_requests(
        requests,
        "string(route_number) AS route_number",
        "nvl(direction_id, 0) AS direction_id",
    )


def _routes_serving(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key,
        "route_id",
        expr("route_short_name AS route_number"),
        mode_name().alias("mode"),
        expr("route_desc AS destination"),
    ).distinct()


def _build_departure_lists(feed: Feed) -> DataFrame:
    """Materialize bounded ``times`` arrays per stop, route and headsign, each with a ``list`` id.

    Duplicates are kept, and -1 represents a null departure time. Route and headsign are encoded as
    a numeric id to keep the shuffled stop times small.
    """
    trips = feed.trips.selectExpr(
        "trip_id", "struct(route_id, trip_headsign) AS variant"
    )
    variant_ids = materialize(
        trips.selectExpr("variant", "variant.*")
        .distinct()
        .join(feed.routes.select("route_id", "route_short_name"), "route_id")
        .withColumn("label", monotonically_increasing_id())
    )
    row_number = "row_number() OVER (PARTITION BY label, stop_id ORDER BY secs)"
    return materialize(
        feed.stop_times.filter("stop_id IS NOT NULL")
        .join(trips.join(variant_ids, "variant").select("trip_id", "label"), "trip_id")
        .selectExpr("label", "stop_id", "nvl(departure_secs, -1) AS secs")
        .selectExpr("*", f"{row_number} DIV {_TIMES_PER_LIST} AS part")
        .groupBy("label", "stop_id", "part")
        .agg(
            expr("collect_list(secs) AS times"),
            collect_hours("int(nullif(secs, -1) DIV 3600)").alias("hours"),
        )
        .join(variant_ids.select("label", "route_short_name", "trip_headsign"), "label")
        .selectExpr("* EXCEPT (label, part)", "monotonically_increasing_id() AS list")
    )


def _match_requested_departures(
    feed: Feed, lists: DataFrame, asked: DataFrame
) -> DataFrame:
    """Return each request's departures at the feed's stops, joining ``times`` after matching."""
    query_key = struct("stop_name_normal", "route_number", "hour_filter")
    asked = asked.filter(f"nvl(hour_filter, 0) BETWEEN 0 AND {_LAST_HOUR}")
    asked = asked.withColumn("question", query_key)
    list_metadata = lists.drop("times").join(feed.named_stops, "stop_id")
    unique_queries = asked.drop("request_id").distinct()
    return (
        join_station_requests(
            list_metadata, unique_queries, {"route_number": "route_short_name"}
        )
        .filter(admits_hour("hours", "hour_filter"))
        .join(asked.select("request_id", "question"), "question")
        .join(lists.select("list", "times").hint("merge"), "list")
        .selectExpr("*", "explode(times) AS secs")
        .selectExpr("*", "nullif(secs, -1) AS departure_secs")
        .filter("hour_filter IS NULL OR departure_secs DIV 3600 = hour_filter")
    )


def _number_departures(
    feed: Feed, key: str, get_departures: Callable[[Feed], DataFrame], hot_rows: int
) -> DataFrame:
    """Number ``get_departures(feed)`` within each ``key``, handling hot stations separately."""
    station_counts = (
        feed.stop_times.groupBy("stop_id")
        .count()
        .join(feed.named_stops, "stop_id")
        .groupBy("stop_name_normal")
        .agg(expr("sum(count) AS n_rows"))
    )
    hot_stations = materialize(find_hot_keys(station_counts, hot_rows))
    departure_columns = ["departure_secs", "route_short_name", "trip_headsign"]
    order_by = [asc_nulls_last(column) for column in departure_columns]

    def select_departures(how: str) -> DataFrame:
        stops = feed.stops.join(hot_stations, "stop_name_normal", how)
        return get_departures(feed.replacing(stops=stops)).select(
            key, *departure_columns
        )

    position = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    numbered = select_departures("left_anti").withColumn("position", position)
    if not hot_stations.isEmpty():
        numbered = numbered.unionByName(
            add_distributed_row_number(select_departures("left_semi"), [key], order_by)
        )
    return numbered.select(
        key,
        "position",
        format_time_secs("departure_secs").alias("time"),
        expr("route_short_name AS route_no"),
        expr("trip_headsign AS destination"),
    )


def _build_stop_lists(feed: Feed, trips: DataFrame) -> DataFrame:
    key_columns = [*LINE_KEY, "trip_id", "stop_sequence"]
    stop_counts = (
        feed.stop_times.join(materialize(trips), "trip_id")
        .groupBy(*key_columns, "stop_id")
        .agg(expr("count(*) AS n_copies"))
        .join(feed.stops, "stop_id")
        .selectExpr(
            *key_columns,
            "stop_name",
            "n_copies",
            "sum(n_copies) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS last_position",
        )
    )
    return explode_copies(stop_counts).selectExpr(
        *LINE_KEY, "int(position) AS position", "trip_id", "stop_sequence", "stop_name"
    )
