"""Approximate distinct counts using fixed-size, mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg

from waystation.feed import Feed
from waystation.operators.patterns import build_stop_patterns
from waystation.sources.scratch import materialize

# A sketch has 2 ** lgConfigK buckets and a standard error of 1.04 / sqrt(buckets): 0.8% and 1.1%.
_TRAFFIC_LG_CONFIG_K = 14
_REACH_LG_CONFIG_K = 13


def build_traffic_sketches(feed: Feed) -> DataFrame:
    """Build HLL sketches of the ``trips`` and ``routes`` for each station and service."""
    return feed.calls.groupBy("stop_name_normal", "service_id").agg(
        hll_sketch_agg("trip_id", _TRAFFIC_LG_CONFIG_K).alias("trips"),
        hll_sketch_agg("route_id", _TRAFFIC_LG_CONFIG_K).alias("routes"),
    )


def estimate_station_traffic(
    sketches: DataFrame, service_ids: Collection[str] | None = None
) -> DataFrame:
    """Estimate distinct trips and routes per station from `build_traffic_sketches` output.

    Optionally filters to ``service_ids``. The row with a null name holds the network-wide totals.
    """
    if service_ids is not None:
        sketches = sketches.filter(col("service_id").isin(list(service_ids)))
    estimates = [
        expr(f"hll_sketch_estimate(hll_union_agg({column})) AS est_{column}")
        for column in ("trips", "routes")
    ]
    station_estimates = sketches.groupBy("stop_name_normal").agg(*estimates)
    return station_estimates.unionByName(
        sketches.agg(*estimates), allowMissingColumns=True
    )


def estimate_one_transfer_reach(feed: Feed) -> DataFrame:
    """Count stations reachable from each one directly (exact) and within one transfer (estimated).

    Enumerating the one-transfer pairs would replicate a hub's entire reachable set for every
    station that reaches the hub. A single sketch of that set is joined instead.
    """
    direct_pairs = materialize(
        build_stop_patterns(feed)
        .selectExpr("stations", "posexplode(stations) AS (place, station)")
        .selectExpr(
            "station", "explode(slice(stations, place + 1, size(stations))) AS reached"
        )
        .distinct()
    )
    reach_sketches = direct_pairs.groupBy("station").agg(
        hll_sketch_agg("reached", _REACH_LG_CONFIG_K)
    )
    return (
        direct_pairs.join(
            materialize(reach_sketches.toDF("reached", "onward")), "reached"
        )
        .groupBy(expr("station AS stop_name_normal"))
        .agg(
            expr("count(*) AS n_direct"),
            expr(
                "greatest(hll_sketch_estimate(hll_union_agg(onward)), count(*)) AS est_reach"
            ),
        )
    )
