"""Pointer jumping to find the end of each chain in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from waystation.sources.scratch import RollingMaterializer

_JUMPS_PER_CHECKPOINT = 3


def find_chain_ends(pointers: DataFrame) -> DataFrame:
    """Return the end of the chain (``last``) and its distance (``n_steps``) for each ``node``.

    ``pointers`` must be acyclic, with one row per node holding its successor or null. Each
    iteration follows the previous one's pointers, so the jump distance grows by a constant factor.
    """
    initial_exprs = (
        "nvl(next, node) AS last",
        "nvl2(next, 1L, 0L) AS n_steps",
        "next IS NULL AS done",
    )
    checkpoint = RollingMaterializer()
    state = checkpoint(pointers.toDF("node", "next").selectExpr("node", *initial_exprs))
    while not (pending := state.filter("NOT done")).isEmpty():
        jump_table = state.toDF("last", "further", "n_more", "done")
        for _ in range(_JUMPS_PER_CHECKPOINT):
            pending = (
                pending.drop("done")
                .join(jump_table, "last")
                .selectExpr(
                    "node", "further AS last", "n_steps + n_more AS n_steps", "done"
                )
            )
        state = checkpoint(pending.union(state.filter("done")).hint("rebalance"))
    return state.drop("done")
