"""Unweighted shortest paths, measured in hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id

from waystation.graph.iteration import iterate_until_converged, add_self_loops
from waystation.graph.two_ended import HUB_EDGES, TwoEndedSearch
from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import materialize

# Distances are precomputed for at most this many hubs. Searches traverse any other hubs directly.
_MAX_HUBS = 32


def shortest_hops_from(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` to each ``node`` reachable from the first column of ``origins``.

    Any additional columns are grouping keys, and each group of origins is searched independently.
    """
    group_keys = origins.columns[1:]
    origins = origins.toDF("node", *group_keys)
    arcs = materialize(add_self_loops(edges.union(origins.select("node", "node"))))

    def step(reached: DataFrame) -> DataFrame:
        return aggregate_for_skew_join(
            reached.join(arcs, "node").filter("is_new OR stays"),
            ["next", *group_keys],
            expr("min(IF(stays, hops, hops + 1)) AS hops"),
            expr("NOT bool_or(stays) AS is_new"),
        ).withColumnRenamed("next", "node")

    return iterate_until_converged(
        origins.selectExpr("*", "0 AS hops", "true AS is_new"), step
    )


def shortest_hops_between(
    pairs: DataFrame, edges: DataFrame, hub_edges: int = HUB_EDGES
) -> DataFrame:
    """Return the minimum ``hops`` from ``origin`` to ``target`` for each distinct pair with a path.

    With multiple hubs, the distances to and from each are computed once for all pairs. The
    per-pair search then only looks for a shorter path that avoids them.
    """
    edges = edges.toDF("tail", "head")
    searches = materialize(
        pairs.toDF("origin", "target").withColumn(
            "search", monotonically_increasing_id()
        )
    )
    degrees = (
        edges.selectExpr("explode(array(tail, head)) AS hub").groupBy("hub").count()
    )
    ranked_hubs = degrees.filter(f"count > {2 * hub_edges}").orderBy(
        desc("count"), "hub"
    )
    hubs = materialize(ranked_hubs.limit(_MAX_HUBS).select("hub"))
    hops_via_hubs = searches.selectExpr("search", "0 AS hops").limit(0)
    if hubs.count() > 1:
        hops_via_hubs = materialize(_shortest_hops_via_hubs(searches, hubs, edges))
        for endpoint in edges.columns:
            edges = edges.join(hubs, col(endpoint) == col("hub"), "left_anti")
    bounded_searches = searches.join(hops_via_hubs, "search", "left").selectExpr(
        *searches.columns, "hops - 1 AS most_hops"
    )
    with TwoEndedSearch(edges, hub_edges) as search:
        candidates = search.hops(bounded_searches).union(hops_via_hubs)
    min_hops = candidates.groupBy("search").agg(expr("min(hops) AS hops"))
    return searches.join(min_hops, "search").select("origin", "target", "hops")


def _shortest_hops_via_hubs(
    searches: DataFrame, hubs: DataFrame, edges: DataFrame
) -> DataFrame:
    hub_origins = hubs.select("hub", "hub")
    to_hubs = shortest_hops_from(hub_origins, edges.select("head", "tail")).toDF(
        "origin", "hub", "n_inward"
    )
    from_hubs = shortest_hops_from(hub_origins, edges).toDF(
        "target", "hub", "n_outward"
    )
    paths = searches.join(to_hubs, "origin").join(from_hubs, ["target", "hub"])
    return paths.groupBy("search").agg(expr("min(n_inward + n_outward) AS hops"))
