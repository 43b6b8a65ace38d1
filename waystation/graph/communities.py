"""Modularity-based community detection using a parallel Louvain method.

See Blondel et al., "Fast unfolding of communities in large networks" (2008). Each node selects the
neighbouring community with the highest modularity gain. Simultaneous moves can conflict, so:

* In each iteration a community either only gains nodes or only loses them, based on its best move.
  This prevents a node from following a neighbour that is leaving, and two nodes from swapping.
* Moves into a community that help individually may lower modularity when combined. Each is applied
  with a probability chosen so that, in expectation, the move is still just worthwhile.

When the remaining gain is small, the communities are contracted into the nodes of a smaller graph.
A hub's edges are only joined and summed, never collected.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from waystation.graph.components import connected_components
from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import Materializer, materialize, workspace

# A level ends after this many consecutive iterations without a modularity improvement.
_MAX_STALLED_ROUNDS = 3


def detect_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of an undirected, weighted graph.

    ``edges`` has two endpoint columns and a positive weight column.

    Each community is connected. A level ends once the modularity gains of all individual moves sum
    to no more than ``tolerance``. The result does not depend on the partitioning.
    """
    edges = edges.toDF("a", "b", "weight").filter("a != b")
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, next)", "weight")
    with workspace(edges.sparkSession) as checkpoint:
        arcs = original_arcs = checkpoint(_merge_parallel_arcs(symmetric_edges))
        members = original_arcs.selectExpr("node", "node AS label").distinct()
        (total_weight,) = original_arcs.selectExpr("double(sum(weight))").first()
        while (
            total_weight
            and (labels := _move_nodes(arcs, total_weight, tolerance, checkpoint))
            is not None
        ):
            members = checkpoint(_relabel(members, labels, "label"))
            arcs = checkpoint(
                _merge_parallel_arcs(
                    _relabel(_relabel(arcs, labels, "node"), labels, "next")
                )
            )
        # Splitting a disconnected community can only increase modularity.
        internal_arcs = original_arcs.join(members, "node").join(
            members.toDF("next", "label"), ["next", "label"]
        )
        return materialize(connected_components(internal_arcs.select("node", "next")))


def _merge_parallel_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("node", "next").agg(F.sum("weight").alias("weight"))


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    joined = df.join(labels.toDF(column, "new_label"), column)
    return joined.withColumn(column, col("new_label")).select(df.columns)


def _move_nodes(
    arcs: DataFrame,
    total_weight: float,
    tolerance: float,
    materialize_result: Materializer,
) -> DataFrame | None:
    """Run the local-moving phase; return the best ``label`` per ``node``, or None if no gain."""
    with workspace(arcs.sparkSession) as checkpoint:
        state = checkpoint(
            aggregate_for_skew_join(arcs, ["node"], expr("sum(weight) AS degree"))
        )
        state = state.withColumn("label", col("node"))
        best_state, best_iteration, best_modularity = None, 0, -1.0
        for iteration in count():
            proposals = checkpoint(_propose_moves(state, arcs, total_weight))
            modularity, potential_gain = proposals.agg(
                F.sum("share") / total_weight,
                F.sum(greatest("gain", lit(0))) * 2 / total_weight,
            ).first()
            if modularity > best_modularity + 1e-12:
                best_state, best_iteration, best_modularity = (
                    proposals,
                    iteration,
                    modularity,
                )
            if (
                potential_gain <= tolerance
                or iteration - best_iteration >= _MAX_STALLED_ROUNDS
            ):
                return (
                    materialize_result(best_state.select("node", "label"))
                    if best_iteration
                    else None
                )
            state = checkpoint(
                _apply_compatible_moves(proposals, total_weight, seed=iteration)
            )


def _propose_moves(state: DataFrame, arcs: DataFrame, total_weight: float) -> DataFrame:
    """Add each node's modularity ``share``, best ``target`` community and ``gain`` from moving.

    ``share`` and ``gain`` are in units of edge weight.
    """
    volumes = aggregate_for_skew_join(state, ["label"], F.sum("degree")).toDF(
        "target", "volume"
    )
    candidates = (
        arcs.join(state.selectExpr("node AS next", "label AS target"), "next")
        .selectExpr("node", "target", "weight", "IF(node = next, 0, weight) AS pull")
        .union(state.selectExpr("node", "label", "0", "0"))
    )
    share_expr = f"weight - degree * (volume / {total_weight}D)"
    score_expr = (
        f"pull - degree * ((volume - IF(target = label, degree, 0)) / {total_weight}D)"
    )
    candidate_expr = f"struct({score_expr} AS value, xxhash64(target), target)"
    return (
        candidates.groupBy("node", "target")
        .agg(expr("sum(weight) AS weight"), expr("sum(pull) AS pull"))
        .join(volumes, "target")
        .join(state, "node")
        .groupBy(*state.columns)
        .agg(
            expr(f"max({share_expr}) FILTER (WHERE target = label) AS share"),
            expr(f"max({score_expr}) FILTER (WHERE target = label) AS staying"),
            expr(f"max({candidate_expr}) FILTER (WHERE target != label) AS best"),
        )
        .selectExpr(
            *state.columns, "share", "best.target", "best.value - staying AS gain"
        )
    )


def _apply_compatible_moves(
    proposals: DataFrame, total_weight: float, seed: int
) -> DataFrame:
    """Return the state after applying non-conflicting moves, always including the best one."""
    ranked = proposals.selectExpr(
        "*", f"struct(gain, xxhash64({seed}, node) AS draw) AS rank"
    )
    community_moves = ranked.filter("gain > 0").selectExpr(
        "rank", "degree", "stack(2, label, false, target, true) AS (community, enters)"
    )
    community_stats = aggregate_for_skew_join(
        community_moves,
        ["community"],
        expr("max(struct(rank, enters)) AS first"),
        expr("sum(IF(enters, degree, 0)) AS entering"),
        expr("sum(IF(enters, 0, degree)) AS leaving"),
    ).selectExpr(
        "community", "struct(first.rank, first.enters AS takes, entering, leaving)"
    )
    penalty_expr = (
        f"degree * ((new.entering + old.leaving - 2 * degree) / {total_weight}D)"
    )
    move_condition = f"""gain > 0 AND new.takes AND NOT old.takes AND (
        (rank = new.rank AND rank = old.rank) OR pmod(rank.draw, 65536) / 65536 * {penalty_expr} < gain
    )"""
    return (
        ranked.join(community_stats.toDF("label", "old"), "label", "left")
        .join(community_stats.toDF("target", "new"), "target", "left")
        .selectExpr("node", "degree", f"IF({move_condition}, target, label) AS label")
    )
