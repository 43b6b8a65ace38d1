"""Weighted PageRank, solved to convergence."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import materialize

_STEPS_PER_CYCLE = 14
_MIN_POWER_STEPS = 2


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return a ``score`` per ``node``, given distinct (from, to, weight) edges. Scores sum to 1.

    With ``M`` the damped transition matrix, scores are proportional to the solution of
    ``x = 1 + M x``; normalising them at the end accounts for dangling nodes. The solver stops when
    the absolute residual is at most ``tolerance`` at every node, which bounds the relative error
    of every ``x`` by the same amount.

    Each cycle propagates the residual for several steps and then takes the linear combination of
    those steps that minimises it (restarted GMRES). This needs about half the shuffles of power
    iteration. Only a small Gram matrix is collected to the driver.
    """
    edges = edges.toDF("node", "next", "weight")
    out_weights = aggregate_for_skew_join(edges, ["node"], expr("sum(weight) AS total"))
    arcs = materialize(
        edges.join(out_weights, "node")
        .selectExpr(
            "node", "next", f"{damping}D * weight / total AS share", "false AS stays"
        )
        .union(nodes.toDF("node").selectExpr("node", "node", "1D", "true"))
    )
    estimate = arcs.filter("stays").selectExpr("node", "0D AS x", "1D AS error")
    while not estimate.filter(f"abs(error) > {tolerance}").isEmpty():
        residuals = materialize(_propagate_residuals(estimate, arcs))
        weights = _solve_mixing_weights(residuals)
        # After k power steps x has accumulated the first k residuals, and the next one remains.
        update_weights = 1 - np.cumsum(weights)
        estimate = residuals.selectExpr(
            "node",
            f"x + {_weighted_residual_sql(update_weights)} AS x",
            f"{_weighted_residual_sql(weights)} AS error",
        )
    total = estimate.select(F.sum("x")).scalar()
    return estimate.select("node", (col("x") / total).alias("score"))


def _propagate_residuals(estimate: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each node's ``x`` and its residuals (``errors``) before and after each power step."""
    state = estimate.withColumnRenamed("error", "error_0")
    for step in range(_STEPS_PER_CYCLE):
        # The self-loop carries a node's earlier values forward. Only the latest residual propagates.
        carried_columns = (
            expr(f"sum(IF(stays, {name}, 0)) AS {name}") for name in state.columns[1:]
        )
        state = (
            state.join(arcs, "node")
            .groupBy(expr("next AS node"))
            .agg(
                *carried_columns,
                expr(f"sum(IF(stays, 0, share * error_{step})) AS error_{step + 1}"),
            )
        )
    return state.select("node", "x", array(*state.columns[2:]).alias("errors"))


def _solve_mixing_weights(residuals: DataFrame) -> np.ndarray:
    """Return weights that sum to 1 and minimise the norm of the combined residuals.

    The first residuals get zero weight, so every cycle includes some power steps and cannot stall.
    """
    dot_products = (
        residuals.selectExpr(
            f"slice(errors, {_MIN_POWER_STEPS + 1}, size(errors)) AS errors"
        )
        .selectExpr("errors", "posexplode(errors) AS (row, a)")
        .selectExpr("row", "a", "posexplode(errors) AS (column, b)")
        .groupBy("row", "column")
        .agg(expr("sum(a * b)"))
        .collect()
    )
    size = _STEPS_PER_CYCLE + 1 - _MIN_POWER_STEPS
    gram_matrix = np.reshape(
        [total for _, _, total in sorted(dot_products)], (size, size)
    )
    if not gram_matrix[-1, -1]:
        return np.eye(_STEPS_PER_CYCLE + 1)[-1]
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    scaled = gram_matrix * np.outer(scale, scale) + 1e-13 * np.eye(size)
    weights = scale * np.linalg.solve(scaled, scale)
    return np.concatenate([np.zeros(_MIN_POWER_STEPS), weights / weights.sum()])


def _weighted_residual_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"({weight:.17e}) * errors[{step}]" for step, weight in enumerate(weights)
    )
