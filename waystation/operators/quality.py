"""Data quality checks and repairs for feed errors that would silently distort results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waystation.feed import Feed, rows_by_trip
from waystation.operators.schedule import first_trip_in_file
from waystation.operators.skew import aggregate_for_skew_join

_TRIP_WINDOW = "PARTITION BY trip_id ORDER BY place"


def check_integrity(feed: Feed) -> DataFrame:
    """Return one row per violated ``rule`` and offending ``id``, or no rows for a valid feed.

    The rules cover referential integrity, duplicate stop times, and unused or unnamed records.
    """
    violations = [*_check_trips(feed), _check_routes(feed), _check_stops(feed)]
    return reduce(DataFrame.union, violations)


def find_time_errors(feed: Feed) -> DataFrame:
    """Validate arrival and departure times, returning one row per distinct stop time and ``fault``.

    The faults are ``unreadable`` (cannot be parsed), ``unpadded`` (one-digit hour), ``untimed_end``
    (no departure at the first or last stop), ``leaves_early`` (departure before arrival) and
    ``backwards`` (departure before the trip's previous non-null departure).
    """
    events = ("arrival", "departure")
    unparseable = " OR ".join(
        f"({event}_time IS NOT NULL AND {event}_secs IS NULL)" for event in events
    )
    unpadded = " OR ".join(
        f"(length({event}_time) = 7 AND {event}_secs IS NOT NULL)" for event in events
    )
    flagged = feed.stop_times.selectExpr(
        "*",
        f"{unparseable} AS unreadable",
        f"{unpadded} AS unpadded",
        "departure_secs < arrival_secs AS leaves_early",
    )
    stop_times = _number_stop_times(
        flagged, "departure_secs", "unreadable", "unpadded", "leaves_early"
    )
    stop_times = stop_times.selectExpr(
        "*",
        "departure_secs IS NULL AND place IN (0, n_rows - 1) AS untimed_end",
        f"departure_secs < lag(departure_secs) IGNORE NULLS OVER ({_TRIP_WINDOW}) AS backwards",
    )
    fault_columns = [
        "unreadable",
        "unpadded",
        "untimed_end",
        "leaves_early",
        "backwards",
    ]
    unpivoted = stop_times.unpivot(
        ["trip_id", "stop_sequence"], fault_columns, "fault", "applies"
    )
    return unpivoted.filter("applies").drop("applies")


def fill_missing_times(feed: Feed) -> DataFrame:
    """Return ``departure_secs`` for each distinct stop time, interpolating missing values.

    ``source`` is ``given``, ``estimated`` (linearly interpolated between the nearest non-null
    times), or ``unknown`` (one side has no non-null time, or the surrounding times decrease).
    """
    filled = interpolate_departures(
        _number_stop_times(feed.stop_times, "departure_secs"), _TRIP_WINDOW
    )
    return filled.select("trip_id", "stop_sequence", "departure_secs", "source")


def interpolate_departures(df: DataFrame, window_spec: str) -> DataFrame:
    """Interpolate null ``departure_secs`` by ``place`` within a window, and add ``source``."""
    known_point = (
        "IF(departure_secs IS NULL, NULL, struct(place, departure_secs AS secs))"
    )
    with_neighbours = df.selectExpr(
        "*",
        f"lag({known_point}) IGNORE NULLS OVER ({window_spec}) AS before",
        f"lead({known_point}) IGNORE NULLS OVER ({window_spec}) AS after",
    )
    numerator = "bigint(after.secs - before.secs) * (place - before.place)"
    estimate = f"int(before.secs + {numerator} DIV (after.place - before.place))"
    secs = f"nvl(departure_secs, IF(after.secs >= before.secs, {estimate}, NULL))"
    source = """CASE WHEN departure_secs IS NOT NULL THEN 'given'
                     WHEN after.secs >= before.secs THEN 'estimated'
                     ELSE 'unknown'
                END"""
    filled = with_neighbours.withColumns(
        {"departure_secs": F.expr(secs), "source": F.expr(source)}
    )
    return filled.drop("before", "after")


def find_duplicate_trips(feed: Feed) -> DataFrame:
    """Return trips with the same route, service, stops and departure times as an earlier trip."""
    return find_duplicates_from_stop_times(feed.stop_times, feed.trips)


def find_duplicates_from_stop_times(
    stop_times: DataFrame, trips: DataFrame
) -> DataFrame:
    """Apply the `find_duplicate_trips` check to any stop times that have ``departure_secs``."""
    dedup_key = "struct(route_id, service_id, halts.stop_id, halts.departure_secs)"
    hashed_trips = (
        rows_by_trip(stop_times, "stop_id", "departure_secs")
        .filter("size(halts) >= 2")
        .join(trips.dropna(subset=["route_id", "service_id"]), "trip_id")
        .selectExpr(
            "trip_id",
            "route_id",
            "trip_ord",
            f"unhex(sha2(to_json({dedup_key}), 256)) AS run",
        )
    )
    groups = aggregate_for_skew_join(
        hashed_trips,
        ["run"],
        first_trip_in_file().alias("kept_trip_id"),
        F.expr("count(*) AS group_size"),
    )
    return (
        hashed_trips.join(groups.filter("group_size > 1"), "run")
        .filter("trip_id != kept_trip_id")
        .select("trip_id", "route_id", "kept_trip_id", "group_size")
    )


def _number_stop_times(stop_times: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate stop times and add a zero-based index (``place``) and ``n_rows`` per trip."""
    return (
        rows_by_trip(stop_times, *columns)
        .selectExpr(
            "trip_id", "size(halts) AS n_rows", "posexplode(halts) AS (place, halt)"
        )
        .selectExpr("* EXCEPT (halt)", "halt.*")
    )


def _collect_violations(df: DataFrame, id_column: str, **rules: str) -> DataFrame:
    """Return rule violations. Each rule is SQL for a violation count, where true counts as one."""
    stack_args = ", ".join(
        f"'{rule}', {id_column}, bigint({expr})" for rule, expr in rules.items()
    )
    results = df.selectExpr(f"stack({len(rules)}, {stack_args}) AS (rule, id, n_rows)")
    return results.filter("n_rows > 0")


def _add_exists_flag(
    df: DataFrame, column: str, lookup: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add ``flag``: true where ``column`` matches a ``key`` value in ``lookup``, otherwise null."""
    lookup_keys = aggregate_for_skew_join(lookup, [key]).selectExpr(
        f"{key} AS {column}", f"true AS {flag}"
    )
    return df.join(lookup_keys, column, "left")


def _check_trips(feed: Feed) -> list[DataFrame]:
    weekly, exceptions = feed.calendars
    services = weekly.select("service_id").union(exceptions.select("service_id"))
    trips = _add_exists_flag(
        feed.trips, "route_id", feed.routes, "route_id", "has_route"
    )
    trips = _add_exists_flag(trips, "service_id", services, "service_id", "has_service")
    stop_time_counts = (
        _add_exists_flag(feed.stop_times, "stop_id", feed.stops, "stop_id", "has_stop")
        .groupBy("trip_id")
        .agg(
            F.expr("count(*) AS n_all"),
            F.expr("size(collect_set(stop_sequence)) AS n_distinct"),
            F.expr("count_if(has_stop IS NULL) AS n_stopless"),
        )
    )
    return [
        _collect_violations(
            trips,
            "trip_id",
            trip_unknown_route="has_route IS NULL",
            trip_unknown_service="has_service IS NULL",
        ),
        _collect_violations(
            stop_time_counts.join(
                feed.trips.selectExpr("trip_id", "true AS is_listed"), "trip_id", "full"
            ),
            "trip_id",
            call_unknown_trip="IF(is_listed, 0, n_all)",
            call_unknown_stop="n_stopless",
            call_repeated="n_all - n_distinct",
            trip_too_short="is_listed AND nvl(n_distinct, 0) < 2",
        ),
    ]


def _check_routes(feed: Feed) -> DataFrame:
    routes = _add_exists_flag(
        feed.routes, "route_id", feed.trips, "route_id", "has_trips"
    )
    return _collect_violations(
        routes, "route_id", route_without_trips="has_trips IS NULL"
    )


def _check_stops(feed: Feed) -> DataFrame:
    stops = _add_exists_flag(
        feed.stops, "stop_id", feed.stop_times, "stop_id", "is_used"
    )
    stops = _add_exists_flag(
        stops, "parent_station", feed.stops, "stop_id", "has_parent"
    )
    return _collect_violations(
        stops,
        "stop_id",
        stop_unnamed="stop_name IS NULL",
        stop_unused="is_used IS NULL AND nvl(location_type, 0) = 0",
        stop_unknown_parent="parent_station IS NOT NULL AND has_parent IS NULL",
    )
