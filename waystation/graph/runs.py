"""Cycle detection and topological ordering for a directed graph given as runs (node sequences).

Runs, such as the stops of trips, have ``run``, ``place`` and ``node``, and each node leads to the
later nodes of its run. A step propagates values along whole runs, so the number of steps depends
on how often a path must switch runs, not on its length.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from waystation.graph.iteration import iterate_until_converged
from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import RollingMaterializer, materialize


def find_cycles(runs: DataFrame, order_hints: DataFrame) -> DataFrame:
    """Return the strongly connected component ID, ``cycle``, of each ``node`` that is on a cycle.

    Nodes in a component share the same highest rank upstream and downstream, so nodes are
    partitioned by that pair until the same node is highest in both directions. The first iteration
    ranks by ``order_hints``, an approximate position per node. Wherever the hints agree with the
    runs, every node is isolated in that one iteration.
    """
    nodes = order_hints.toDF("node", "guess").withColumn("part", lit(0))
    checkpoint = RollingMaterializer()
    cycles = nodes.selectExpr("node", "node AS cycle").limit(0)
    for seed in count():
        rank_sql = f"xxhash64({seed}, node)" if seed else "IF(forward, guess, -guess)"
        both_directions = nodes.selectExpr(
            "*", "explode(array(true, false)) AS forward"
        ).selectExpr(
            "*",
            "struct(node, forward) AS end",
            f"struct({rank_sql} AS rank, node) AS rank",
        )
        bidirectional_runs = runs.join(both_directions, "node").selectExpr(
            "struct(run, part, forward) AS run",
            "IF(forward, place, -place) AS place",
            "end AS node",
        )
        max_ranks = _propagate_max_rank(
            checkpoint(bidirectional_runs),
            both_directions.select("end", "rank"),
            pace=0,
        )
        node_parts = aggregate_for_skew_join(
            max_ranks.select("node.*", "value.rank"),
            ["node"],
            expr("max(rank.node) FILTER (WHERE forward) AS upstream"),
            expr("max(rank.node) FILTER (WHERE NOT forward) AS downstream"),
        ).selectExpr("node", "struct(upstream, downstream) AS part")
        part_sizes = aggregate_for_skew_join(
            node_parts, ["part"], expr("count(*) AS n_nodes")
        )
        candidates = materialize(
            node_parts.join(part_sizes.filter("n_nodes > 1"), "part")
        )
        is_resolved = expr("part.upstream = part.downstream")
        cycles = cycles.union(
            candidates.filter(is_resolved).select("node", "part.upstream")
        )
        if (nodes := candidates.filter(~is_resolved)).isEmpty():
            return cycles


def topological_keys(runs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return a topological sort ``key`` for each ``node``. The runs must be acyclic.

    ``ranks`` maps each node to any sortable value. The key is the highest upstream rank and the
    longest distance from it, so nodes sort as early as rank allows and a branch stays contiguous.
    """
    return _propagate_max_rank(runs, ranks, pace=1).withColumnRenamed("value", "key")


def _propagate_max_rank(runs: DataFrame, ranks: DataFrame, pace: int) -> DataFrame:
    """Return each node's ``value``: the highest upstream ``rank`` and its distance times ``pace``."""
    running_max_sql = f"""max(struct(value.rank, value.way - {pace} * place AS way))
                 OVER (PARTITION BY run ORDER BY place)"""

    def step(state: DataFrame) -> DataFrame:
        candidates = (
            runs.join(state, "node")
            .selectExpr("*", f"{running_max_sql} AS best")
            .selectExpr(
                "*", f"struct(best.rank, best.way + {pace} * place AS way) AS offer"
            )
        )
        is_new = expr("bool_or(offer > value) AS is_new")
        return aggregate_for_skew_join(
            candidates, ["node"], is_new, expr("max(offer) AS value")
        )

    initial_state = ranks.toDF("node", "rank").selectExpr(
        "node", "struct(rank, 0 AS way) AS value"
    )
    return iterate_until_converged(initial_state, step)
