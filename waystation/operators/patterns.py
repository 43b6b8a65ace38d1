"""Stop patterns: the distinct station sequences that trips serve.

A network has far fewer patterns than trips, so every job that ignores times starts from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, struct

from waystation.feed import STOP_LIST, Feed, rows_by_trip
from waystation.operators.schedule import (
    LINE_KEY,
    first_trip_in_file,
    filter_numbered_trips,
)
from waystation.operators.skew import (
    add_distributed_row_number,
    aggregate_for_skew_join,
)


def build_stop_patterns(feed: Feed) -> DataFrame:
    """Return one row per ``route_id``, ``direction_id`` and sequence of ``stations``.

    Each row includes ``route_number``, ``n_trips`` and the ``first_trip`` in file order. Trips are
    grouped by stop IDs first, so stop times are shuffled once and never joined on a skewed stop key.
    """
    direction_key = ["route_id", "direction_id"]
    trips = feed.trips.select("trip_id", "trip_ord", *direction_key)
    stop_sequences = (
        rows_by_trip(
            feed.stop_times.filter("stop_id IS NOT NULL"), "stop_id", trips=trips
        )
        .groupBy(*direction_key, expr("to_json(halts.stop_id) AS stops"))
        .agg(
            expr("count(*) AS n_trips"),
            expr("min(struct(trip_ord, trip_id)) AS first_trip"),
        )
    )
    station_sequences = (
        stop_sequences.selectExpr(
            "*", STOP_LIST, "from_json(stops, 'array<string>') AS ids"
        )
        .selectExpr("*", "posexplode_outer(ids) AS (place, stop_id)")
        .join(
            feed.named_stops.selectExpr("stop_id", "stop_name_normal AS station"),
            "stop_id",
        )
        .groupBy(*direction_key, "stop_list")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, station))).station AS stations"
            ),
            expr("first(n_trips) AS n_trips"),
            expr("first(first_trip) AS first_trip"),
        )
    )
    return (
        station_sequences.groupBy(*direction_key, "stations")
        .agg(expr("sum(n_trips) AS n_trips"), expr("min(first_trip) AS first_trip"))
        .join(
            feed.routes.selectExpr("route_id", "route_short_name AS route_number"),
            "route_id",
        )
    )


def explode_stations(patterns: DataFrame) -> DataFrame:
    """Explode each pattern to one row per ``station`` in its sequence."""
    return patterns.selectExpr("*", "explode(stations) AS station")


def hops(patterns: DataFrame) -> DataFrame:
    """Explode each pattern to one row per pair of consecutive, different stations."""
    return (
        patterns.selectExpr("*", "posexplode(stations) AS (place, from_station)")
        .selectExpr("* EXCEPT (place)", "get(stations, place + 1) AS to_station")
        .filter("from_station != to_station")
    )


def explode_station_pairs(patterns: DataFrame) -> DataFrame:
    """Explode each pattern to one row per ``from_station`` and later ``to_station``."""
    boardings = patterns.selectExpr(
        "*", "posexplode(stations) AS (place, from_station)"
    )
    return boardings.selectExpr(
        "* EXCEPT (place)",
        "explode(slice(stations, place + 2, size(stations))) AS to_station",
    )


def route_patterns(feed: Feed) -> DataFrame:
    """Rank patterns by trip count within each route and direction, with their share of its trips."""
    direction_key = ["route_id", "direction_id"]
    ranked_patterns = add_distributed_row_number(
        build_stop_patterns(feed), direction_key, [desc("n_trips"), asc("first_trip")]
    ).withColumn("variant", struct(*direction_key))
    totals = aggregate_for_skew_join(
        ranked_patterns, ["variant"], expr("sum(n_trips) AS n_all")
    )
    return ranked_patterns.join(totals, "variant").selectExpr(
        *direction_key,
        "int(position) AS pattern_no",
        "array_join(stations, ' > ') AS stations",
        "size(stations) AS n_calls",
        "n_trips",
        "n_trips / n_all AS share",
        "first_trip.trip_id AS first_trip_id",
    )


def representative_trip_audit(feed: Feed) -> DataFrame:
    """Count the stations each line's representative trip misses, and find its most complete trip."""
    lines = (
        filter_numbered_trips(feed)
        .groupBy(*LINE_KEY)
        .agg(expr("count(*) AS n_trips"), first_trip_in_file().alias("trip_id"))
    )
    station_coverage = (
        explode_stations(
            build_stop_patterns(feed).selectExpr(
                "*", "size(array_distinct(stations)) AS n_stations"
            )
        )
        .groupBy(*LINE_KEY)
        .agg(
            expr("count(DISTINCT station) AS n_served"),
            expr("min(struct(first_trip, n_stations)) AS earliest"),
            expr("min(struct(-n_stations, first_trip)).first_trip.trip_id AS fullest"),
        )
    )
    n_listed_sql = "IF(earliest.first_trip.trip_id = trip_id, earliest.n_stations, 0L)"
    return lines.join(station_coverage, LINE_KEY, "left").selectExpr(
        *LINE_KEY,
        "n_trips",
        "trip_id",
        f"{n_listed_sql} AS n_listed",
        "nvl(n_served, 0) AS n_served",
        f"nvl(n_served, 0) - {n_listed_sql} AS n_missed",
        "nvl(fullest, trip_id) AS fullest_trip_id",
    )
