"""Analyse rider demand and how well the network serves it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from waystation.feed import Feed
from waystation.functions.names import normalize_name
from waystation.operators.connections import PAIR_KEY, add_transfer_candidates
from waystation.operators.network import LINK_KEY
from waystation.operators.patterns import (
    build_stop_patterns,
    explode_station_pairs,
    explode_stations,
)
from waystation.operators.requests import deduplicate_requests
from waystation.operators.skew import aggregate_for_skew_join
from waystation.operators.spelling import fuzzy_join_names
from waystation.sources.scratch import materialize


def resolve_requests(feed: Feed, requests: DataFrame) -> DataFrame:
    """Resolve each journey request's stop names to stations and add a ``status``.

    The status is ``unknown_start``, ``unknown_end``, ``bad_hour``, ``repaired`` (normalising
    changed a name) or ``ok``, whichever applies first.
    """
    resolved = requests.distinct().withColumns(
        {
            "start_key": normalize_name("start_stop"),
            "end_key": normalize_name("end_stop"),
        }
    )
    for endpoint in ("start", "end"):
        stations = feed.stations.toDF(f"{endpoint}_station")
        resolved = resolved.join(
            stations, expr(f"{endpoint}_key = {endpoint}_station"), "left"
        )
    return resolved.selectExpr(
        "* EXCEPT (start_key, end_key)",
        """CASE WHEN start_station IS NULL THEN 'unknown_start'
                WHEN end_station IS NULL THEN 'unknown_end'
                WHEN hour_filter NOT BETWEEN 0 AND 99 THEN 'bad_hour'
                WHEN start_station != start_stop OR end_station != end_stop THEN 'repaired'
                ELSE 'ok'
           END AS status""",
    )


def suggest_station_names(feed: Feed, requests: DataFrame, top_n: int = 3) -> DataFrame:
    """Suggest the ``top_n`` closest stations within edit distance 2 of each unmatched name."""
    unmatched_names = materialize(
        deduplicate_requests(requests, *PAIR_KEY)
        .selectExpr("explode(array(start_stop, end_stop)) AS text")
        .filter("text IS NOT NULL")
        .groupBy("text")
        .count()
        .withColumn("asked_name", normalize_name("text"))
        .groupBy("asked_name")
        .agg(expr("sum(count) AS n_asked"))
        .join(feed.stations.toDF("asked_name"), "asked_name", "left_anti")
    )
    rank_sql = (
        "row_number() OVER (PARTITION BY asked_name ORDER BY edit_distance, station)"
    )
    return (
        fuzzy_join_names(
            unmatched_names.select("asked_name"), feed.stations.toDF("station")
        )
        .selectExpr("asked_name", f"{rank_sql} AS position", "station", "edit_distance")
        .filter(col("position") <= top_n)
        .join(unmatched_names, "asked_name")
    )


def find_popular_pairs(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the origin-destination pairs that account for at least ``min_share`` of requests.

    Deduplicating requests already requires a shuffle, and exact counting costs less than that,
    so no sketch is used and ``est_requests`` is exact.
    """
    unique_requests = deduplicate_requests(requests.dropna(subset=PAIR_KEY), *PAIR_KEY)
    counts = materialize(
        unique_requests.groupBy(*PAIR_KEY).agg(expr("count(*) AS est_requests"))
    )
    total = counts.select(F.sum("est_requests")).scalar()
    return counts.withColumn("n_total", total).filter(
        f"est_requests >= {min_share} * n_total"
    )


def unserved_demand(feed: Feed, requests: DataFrame) -> DataFrame:
    """Return the demand for requested pairs of served stations that have no direct connection.

    ``n_transfer_stations`` counts the stations where one transfer between routes connects the pair.
    """
    patterns = materialize(build_stop_patterns(feed).select("route_id", "stations"))
    direct_pairs = materialize(
        explode_station_pairs(patterns)
        .groupBy(*LINK_KEY)
        .agg(
            expr("IF(min(route_id) = max(route_id), min(route_id), NULL) AS sole_route")
        )
    )
    served_stations = aggregate_for_skew_join(explode_stations(patterns), ["station"])
    unserved_pairs = materialize(
        deduplicate_requests(
            requests.filter("start_stop != end_stop"), *PAIR_KEY, "rider_id"
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("count(*) AS n_requests"), expr("count(DISTINCT rider_id) AS n_riders")
        )
        .join(served_stations.toDF("start_stop"), "start_stop")
        .join(served_stations.toDF("end_stop"), "end_stop")
        .join(direct_pairs.toDF(*PAIR_KEY, "sole_route"), PAIR_KEY, "left_anti")
    )
    transfer_counts = (
        add_transfer_candidates(unserved_pairs.select(*PAIR_KEY), direct_pairs)
        .join(
            direct_pairs.toDF("start_stop", "via", "sole_first"), ["start_stop", "via"]
        )
        .join(direct_pairs.toDF("via", "end_stop", "sole_second"), ["via", "end_stop"])
        .filter("(sole_first = sole_second) IS NOT TRUE")
        .groupBy(*PAIR_KEY)
        .agg(expr("count(*) AS n_transfer_stations"))
    )
    return unserved_pairs.join(transfer_counts, PAIR_KEY, "left").fillna(
        {"n_transfer_stations": 0}
    )


def route_closure_impact(feed: Feed, requests: DataFrame) -> DataFrame:
    """Count the stations, direct connections and requests served exclusively by each route."""
    request_counts = (
        deduplicate_requests(requests, *PAIR_KEY)
        .groupBy(*PAIR_KEY)
        .count()
        .toDF(*LINK_KEY, "n_requests")
    )
    # A self-pair represents the station itself, so one pass counts lost stations and connections.
    served_pairs = materialize(
        build_stop_patterns(feed)
        .selectExpr(
            "route_id", "stations", "posexplode(stations) AS (place, from_station)"
        )
        .selectExpr(
            "route_id",
            "from_station",
            "explode(slice(stations, place + 1, size(stations))) AS to_station",
        )
        .distinct()
    )
    is_pair_sql = "from_station != to_station"
    losses = (
        served_pairs.groupBy(*LINK_KEY)
        .agg(expr("count(*) AS n_routes"), expr("min(route_id) AS route_id"))
        .filter("n_routes = 1")
        .join(request_counts, LINK_KEY, "left")
        .groupBy("route_id")
        .agg(
            expr(f"count_if(NOT {is_pair_sql}) AS n_stations_lost"),
            expr(f"count_if({is_pair_sql}) AS n_pairs_lost"),
            expr(f"sum(n_requests) FILTER (WHERE {is_pair_sql}) AS n_requests_lost"),
        )
    )
    totals = served_pairs.groupBy("route_id").agg(
        expr(f"count_if({is_pair_sql}) AS n_pairs")
    )
    return (
        totals.join(losses, "route_id", "left")
        .select(
            "route_id", "n_stations_lost", "n_pairs", "n_pairs_lost", "n_requests_lost"
        )
        .fillna(0)
    )
