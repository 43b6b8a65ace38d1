"""Service coverage within walking distance of each point on a global latitude/longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from waystation.feed import Feed
from waystation.functions.geo import EARTH_RADIUS_M, distance_m, point
from waystation.operators.skew import aggregate_for_skew_join, repartition_for_fanout
from waystation.operators.stations import positioned
from waystation.sources.scratch import materialize

STEPS_PER_DEGREE = 500

_GRID_POINT_KEY = ["lat_index", "lon_index"]


def service_coverage(feed: Feed, radius_m: float = 400) -> DataFrame:
    """Count the served stations, routes and trip runs within ``radius_m`` of each grid point.

    A point's coordinates are its indexes divided by `STEPS_PER_DEGREE`. Points with no served stop
    in range are omitted, and ``nearest_m`` is the distance to the closest one. A trip counts once
    per service date, even if several of its stops are in range. Trips with the same stops are
    aggregated before the grid join, so cost scales with network size rather than service frequency.
    """
    date_counts = aggregate_for_skew_join(
        feed.running_dates, ["service_id"], expr("count(*) AS n_dates")
    )
    variants = materialize(
        feed.stop_times.groupBy("trip_id")
        .agg(expr("sort_array(collect_set(stop_id)) AS stops"))
        .join(feed.routed_trips, "trip_id")
        .groupBy("route_id", "stops", "service_id")
        .count()
        .join(date_counts, "service_id", "left")
        .groupBy("route_id", "stops")
        .agg(expr("sum(count * nvl(n_dates, 0)) AS n_runs"))
        .withColumn("variant", monotonically_increasing_id())
    ).selectExpr("* EXCEPT (stops)", "explode(stops) AS stop_id")
    stops = positioned(feed.stops.filter("stop_name IS NOT NULL"))
    served_stops = stops.join(aggregate_for_skew_join(variants, ["stop_id"]), "stop_id")
    nearby_points = materialize(_explode_nearby_grid_points(served_stops, radius_m))

    station_stats = nearby_points.groupBy(*_GRID_POINT_KEY).agg(
        expr("min(metres) AS nearest_m"),
        expr("count(DISTINCT stop_name_normal) AS n_stations"),
    )
    service_stats = (
        variants.join(nearby_points, "stop_id")
        .select(*_GRID_POINT_KEY, "route_id", "variant", "n_runs")
        .distinct()
        .groupBy(*_GRID_POINT_KEY)
        .agg(
            expr("count(DISTINCT route_id) AS n_routes"), expr("sum(n_runs) AS n_runs")
        )
    )
    return station_stats.join(service_stats, _GRID_POINT_KEY)


def _explode_nearby_grid_points(stops: DataFrame, radius_m: float) -> DataFrame:
    """Return one row per stop and grid point within the radius, with the distance in ``metres``."""
    radius_rad = radius_m / EARTH_RADIUS_M
    pole_index = 90 * STEPS_PER_DEGREE
    lat_steps = math.ceil(math.degrees(radius_rad) * STEPS_PER_DEGREE) + 1
    # A circle's longitude span grows towards the poles, and is 360 degrees if it contains a pole.
    sine_sql = f"{math.sin(radius_rad)}D / cos(radians(stop_lat))"
    half_width_sql = f"int(IF({sine_sql} < 1, degrees(asin({sine_sql})), 180) * {STEPS_PER_DEGREE}) + 2"
    by_latitude = stops.selectExpr(
        "*",
        f"int(stop_lon * {STEPS_PER_DEGREE}) - ({half_width_sql}) AS west",
        f"least(2 * ({half_width_sql}), {4 * pole_index - 1}) AS width",
        f"""explode(sequence(int(stop_lat * {STEPS_PER_DEGREE}) - {lat_steps},
                             int(stop_lat * {STEPS_PER_DEGREE}) + {lat_steps})) AS lat_index""",
    ).filter(f"abs(lat_index) < {pole_index}")
    wrapped_lon_sql = (
        f"pmod(unwrapped + {2 * pole_index}, {4 * pole_index}) - {2 * pole_index}"
    )
    return (
        repartition_for_fanout(by_latitude, "stop_id", "lat_index")
        .selectExpr("*", "explode(sequence(west, west + width)) AS unwrapped")
        .selectExpr("*", f"{wrapped_lon_sql} AS lon_index")
        .withColumn(
            "spot",
            point(*(f"{index} / {STEPS_PER_DEGREE}" for index in _GRID_POINT_KEY)),
        )
        .withColumn("metres", distance_m("position", "spot"))
        .filter(col("metres") <= radius_m)
        .select("stop_id", "stop_name_normal", *_GRID_POINT_KEY, "metres")
    )
