"""Route polylines, with straight segments between stops in planar longitude/latitude coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from waystation.feed import Feed, rows_by_trip, scattered_rows_by_trip
from waystation.functions.geo import is_positioned
from waystation.operators.schedule import LINE_KEY, representative_trips
from waystation.operators.segment_join import (
    TESTS_PER_SEGMENT,
    count_crossings_by_owner,
)
from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import materialize
from waystation.tasks.simplification import point_significance_column

ZOOMS = (8, 10, 12, 14)
TILE_PIXELS = 256

_POINT_SQL = "struct(stop_lon AS lon, stop_lat AS lat)"
_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_ROUTE_PAIR_KEY = ["route_a", "route_b"]
_ROUTES_PER_SEGMENT = 64


def build_route_lines(feed: Feed) -> DataFrame:
    """Build a polyline of ``points`` from the stop list of each route number and direction.

    Drops stops without coordinates, consecutive duplicate points and lines with under two points.
    """
    trips = materialize(representative_trips(feed))
    stop_points = feed.stops.filter(is_positioned()).selectExpr(
        "stop_id", f"{_POINT_SQL} AS point"
    )
    trip_stops = feed.stop_times.join(trips, "trip_id", "left_semi").join(
        stop_points, "stop_id"
    )
    points_sql = (
        "filter(halts.point, (point, n) -> NOT point <=> get(halts, n - 1).point)"
    )
    return (
        scattered_rows_by_trip(trip_stops, "point")
        .join(trips, "trip_id")
        .selectExpr(*LINE_KEY, f"{points_sql} AS points")
        .filter("size(points) > 1")
    )


def simplify_lines(lines: DataFrame, zooms: Sequence[int] = ZOOMS) -> DataFrame:
    """Simplify each line per ``zoom``, returning its original ``n_points`` and the ``kept`` points.

    Uses the Douglas-Peucker algorithm with a one-pixel tolerance. Each retained point has ``lon``,
    ``lat`` and a 1-based ``point_no``. Point significance is computed once per line for all zoom
    levels, and a higher zoom retains every point of a lower one.
    """
    indexed_points_sql = "transform(points, (point, n) -> struct(n + 1 AS point_no, point.lon, point.lat))"
    tolerance_sql = f"360 / ({TILE_PIXELS} * pow(2, zoom))"
    return (
        lines.withColumn(
            "significance", point_significance_column("points.lon", "points.lat")
        )
        .withColumn("zoom", explode(lit(sorted(set(zooms))).cast("array<int>")))
        .selectExpr(
            "* EXCEPT (points, significance)",
            "size(points) AS n_points",
            f"filter({indexed_points_sql}, (point, n) -> significance[n] > {tolerance_sql}) AS kept",
        )
    )


def route_crossings(
    feed: Feed, tests_per_segment: int = TESTS_PER_SEGMENT
) -> DataFrame:
    """Find pairs of routes whose polylines cross but that have no station in common.

    A route's segments link consecutive stops with coordinates on any of its trips. ``n_crossings``
    counts the crossing pairs of segments, and ``lon`` and ``lat`` are the westernmost crossing.

    Routes are grouped by their busiest station (``clan``). Routes in a group share that station, so
    their segments need no intersection tests against each other. This avoids pairwise comparison of
    a hub's routes. A segment shared by several routes in a group is tested once.
    """
    station_segments = materialize(_route_stations_and_segments(feed))
    route_stations = materialize(
        station_segments.select("route_id", "station").distinct()
    )
    route_counts = aggregate_for_skew_join(
        route_stations, ["station"], expr("count(*) AS n_routes")
    )
    route_counts = materialize(
        route_counts.withColumn("number", monotonically_increasing_id())
    )
    hub_id = expr("max(struct(n_routes, number)).number AS clan")
    hub_groups = materialize(
        aggregate_for_skew_join(
            route_stations.join(route_counts, "station"), ["route_id"], hub_id
        )
    )
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(_ENDPOINT_COLUMNS)}, clan ORDER BY route_id)"
    segments = materialize(
        station_segments.drop("station")
        .dropna()
        .distinct()
        .join(hub_groups, "route_id")
        .selectExpr("*", f"({rank_sql} - 1) DIV {_ROUTES_PER_SEGMENT} AS part")
        .groupBy(*_ENDPOINT_COLUMNS, "clan", "part")
        .agg(expr("collect_list(route_id) AS owners"))
        .withColumn("segment", monotonically_increasing_id())
    )
    pairs = count_crossings_by_owner(segments, tests_per_segment).toDF(
        *_ROUTE_PAIR_KEY, "n_crossings", "lon", "lat"
    )
    # Routes in different groups can only share a station that is served by multiple groups.
    is_multi_group = expr("min(clan) < max(clan) AS is_mixed")
    multi_group_stations = aggregate_for_skew_join(
        route_stations.join(hub_groups, "route_id"), ["station"], is_multi_group
    ).filter("is_mixed")
    shared_stations = materialize(
        route_stations.join(multi_group_stations, "station").select(
            "route_id", "station"
        )
    )
    connected_pairs = (
        pairs.join(shared_stations.toDF("route_b", "station"), "route_b", "left_semi")
        .join(shared_stations.toDF("route_a", "station"), "route_a")
        .join(
            shared_stations.toDF("route_b", "station"),
            ["route_b", "station"],
            "left_semi",
        )
    )
    return pairs.join(
        materialize(connected_pairs.select(*_ROUTE_PAIR_KEY).distinct()),
        _ROUTE_PAIR_KEY,
        "left_anti",
    )


def _route_stations_and_segments(feed: Feed) -> DataFrame:
    """Return each route's distinct stations with the endpoints of any outgoing segments."""
    stop_points = feed.stops.filter("stop_name IS NOT NULL").select(
        "stop_id",
        col("stop_name_normal").alias("station"),
        when(is_positioned(), expr(_POINT_SQL)).alias("point"),
    )
    next_point_sql = (
        "lead(point) IGNORE NULLS OVER (PARTITION BY route_id, digest ORDER BY place)"
    )
    return (
        rows_by_trip(feed.stop_times.filter("stop_id IS NOT NULL"), "stop_id")
        .join(feed.routed_trips, "trip_id")
        .selectExpr("route_id", "halts.stop_id AS stops")
        .distinct()
        .selectExpr("*", "sha2(to_json(stops), 256) AS digest")
        .selectExpr("route_id", "digest", "posexplode(stops) AS (place, stop_id)")
        .join(stop_points, "stop_id")
        .selectExpr("*", f"{next_point_sql} AS next")
        .selectExpr(
            "*", "IF(point != next, sort_array(array(point, next)), NULL) AS ends"
        )
        .selectExpr(
            "route_id",
            "station",
            *(f"ends[{n}].{axis}" for n in (0, 1) for axis in ("lon", "lat")),
        )
        .toDF("route_id", "station", *_ENDPOINT_COLUMNS)
        .distinct()
    )
