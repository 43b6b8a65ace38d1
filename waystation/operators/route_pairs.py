"""Pairwise route metrics: link overlap, interchanges and similarity.

A single hub may serve a large share of all routes, so these jobs avoid self-joining routes at hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from waystation.feed import Feed
from waystation.functions.sets import set_fingerprint
from waystation.operators.network import LINK_KEY
from waystation.operators.patterns import hops, build_stop_patterns
from waystation.operators.skew import (
    find_hot_keys,
    aggregate_for_skew_join,
    salted_join,
)
from waystation.sources.scratch import materialize

# A station with more routes than this counts as a hub.
HUB_ROUTE_THRESHOLD = 32


def route_overlap(feed: Feed) -> DataFrame:
    """Return route pairs that share directed links, with the shared fraction for each route."""
    links = materialize(
        hops(build_stop_patterns(feed)).select("route_id", *LINK_KEY).distinct()
    )
    link_counts = aggregate_for_skew_join(links, ["route_id"], count("*"))
    return (
        salted_join(
            links.toDF("route_a", *LINK_KEY), links.toDF("route_b", *LINK_KEY), LINK_KEY
        )
        .filter("route_a < route_b")
        .groupBy("route_a", "route_b")
        .agg(expr("count(*) AS n_shared"))
        .join(link_counts.toDF("route_a", "n_a"), "route_a")
        .join(link_counts.toDF("route_b", "n_b"), "route_b")
        .selectExpr(
            "route_a",
            "route_b",
            "n_shared",
            "n_shared / n_a AS share_a",
            "n_shared / n_b AS share_b",
        )
    )


def route_interchange_counts(
    feed: Feed, hub_threshold: int = HUB_ROUTE_THRESHOLD
) -> DataFrame:
    """Return exact counts of each route's stations, interchange stations and connecting routes.

    Routes that share a hub are counted without enumerating the pairs. Pairs at other stations are
    enumerated, and counted only if they do not also share a hub.
    """
    route_stations = _route_stations(feed)
    route_counts = aggregate_for_skew_join(
        route_stations, ["station"], expr("count(*) AS n_rows")
    )
    hubs = find_hot_keys(route_counts, hub_threshold)
    routes = materialize(
        route_stations.join(route_counts, "station")
        .join(
            hubs.selectExpr("station", "struct(n_rows, station) AS hub"),
            "station",
            "left",
        )
        .groupBy("route_id")
        .agg(
            expr("count(*) AS n_stations"),
            expr("count_if(n_rows > 1) AS n_interchanges"),
            expr("sort_array(collect_list(hub)).station AS hubs"),
        )
    )
    non_hub_stations = route_stations.join(hubs, "station", "left_anti")
    non_hub_connections = (
        salted_join(
            non_hub_stations,
            non_hub_stations.withColumnRenamed("route_id", "other"),
            ["station"],
        )
        .select("route_id", "other")
        .distinct()
        .join(routes, "route_id")
        .join(routes.selectExpr("route_id AS other", "hubs AS theirs"), "other")
        .selectExpr("route_id", "IF(arrays_overlap(hubs, theirs), 0L, 1L) AS n_met")
    )
    # Subtract one from each total to exclude the route's match with itself.
    connections = non_hub_connections.union(_count_routes_sharing_hubs(routes)).groupBy(
        "route_id"
    )
    return routes.drop("hubs").join(
        connections.agg(expr("sum(n_met) - 1 AS n_routes_met")), "route_id"
    )


def find_similar_routes(feed: Feed, threshold: float = 0.6) -> DataFrame:
    """Return route pairs whose station sets have a Jaccard similarity of at least ``threshold``.

    The result is exact. Sets that meet the threshold must share one of their least frequent
    stations (prefix filtering), so joining only on those avoids generating candidates at hubs.
    Identical station sets are deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    route_stations = _route_stations(feed)
    routes = aggregate_for_skew_join(
        route_stations,
        ["route_id"],
        set_fingerprint("station").alias("set"),
        expr("count(*) AS size"),
    )
    # Bucket stations by frequency so that finding a set's prefix does not require sorting the set.
    frequency_buckets = aggregate_for_skew_join(
        route_stations, ["station"], expr("int(4 * log2(count(*))) AS level")
    )
    set_members = materialize(
        route_stations.join(routes, "route_id")
        .join(frequency_buckets, "station")
        .drop("route_id")
        .distinct()
    )
    prefix_buckets = (
        set_members.groupBy("set", "size", "level")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY set ORDER BY level) - count AS n_quieter",
        )
        .filter(f"n_quieter <= size - ceil({threshold} * size)")
    )
    prefixes = set_members.join(prefix_buckets, ["set", "size", "level"]).select(
        "set", "size", "station"
    )
    left = prefixes.toDF("a", "n_a", "station")
    right = prefixes.toDF("b", "n_b", "station")
    candidates = (
        salted_join(left, right, ["station"])
        .filter(f"a <= b AND least(n_a, n_b) >= {threshold} * greatest(n_a, n_b)")
        .drop("station")
        .distinct()
    )
    similar_pairs = materialize(
        candidates.join(set_members.selectExpr("set AS a", "station"), "a")
        .join(set_members.selectExpr("set AS b", "station"), ["b", "station"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(expr("count(*) / (n_a + n_b - count(*)) AS similarity"))
        .filter(col("similarity") >= threshold)
        .join(routes.selectExpr("set AS a", "route_id AS one"), "a")
        .select("one", "b", "similarity")
    )
    return (
        salted_join(
            similar_pairs, routes.selectExpr("set AS b", "route_id AS other"), ["b"]
        )
        .filter("similarity < 1 OR one < other")
        .selectExpr(
            "least(one, other) AS route_a",
            "greatest(one, other) AS route_b",
            "similarity",
        )
    )


def _route_stations(feed: Feed) -> DataFrame:
    route_stations = feed.call_counts().selectExpr(
        "route_id", "stop_name_normal AS station"
    )
    return materialize(route_stations.distinct())


def _count_routes_sharing_hubs(routes: DataFrame) -> DataFrame:
    """Count the routes sharing a hub with each ``route_id``, as partial ``n_met`` counts to sum.

    Each pair is counted at its busiest shared hub, which depends only on the list of busier hubs
    that each route serves. Grouping a hub's routes by that list gives few groups (just one at the
    busiest hub), so groups are compared instead of individual routes.
    """
    group_key = ["hub", "busier"]
    route_hubs = routes.selectExpr("*", "posexplode(hubs) AS (place, hub)").selectExpr(
        "route_id", "hub", "slice(hubs, place + 2, size(hubs)) AS busier"
    )
    groups = route_hubs.groupBy(*group_key).agg(expr("count(*) AS n_routes"))
    other_groups = groups.withColumnRenamed("busier", "theirs")
    group_pairs = salted_join(groups.select(*group_key), other_groups, ["hub"])
    busiest_hub_pairs = group_pairs.filter("NOT arrays_overlap(busier, theirs)")
    connection_counts = aggregate_for_skew_join(
        busiest_hub_pairs, group_key, expr("sum(n_routes) AS n_met")
    )
    return route_hubs.join(connection_counts, group_key).select("route_id", "n_met")
