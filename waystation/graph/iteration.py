"""Fixed-point iteration for graph algorithms.

A step joins a table of nodes to *arcs* and aggregates by destination. Arcs are the edges plus one
self-loop per node, which carries the node's own row forward. A step therefore reads its input once,
and several steps chain into one plan that shuffles the arcs only once. Each chain's result is
checkpointed and the previous checkpoint removed, so a lost executor costs at most one chain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from waystation.sources.scratch import RollingMaterializer

STEPS_PER_CHECKPOINT = 4


def add_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop per node to a two-column table of directed edges.

    Returns the distinct arcs ``node``, ``next``, with ``stays`` marking the self-loops.
    """
    return (
        edges.toDF("a", "b")
        .selectExpr("stack(3, a, b, a, a, b, b) AS (node, next)")
        .distinct()
        .selectExpr("*", "node = next AS stays")
    )


def iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``step`` until no row has ``is_new`` set. There is no limit on the number of steps."""
    checkpoint = RollingMaterializer()
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            state = step(state)
        state = checkpoint(state)
        if state.filter("is_new").isEmpty():
            return state.drop("is_new")
