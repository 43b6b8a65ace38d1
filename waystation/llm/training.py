"""Shared training utilities for the scorers: holdout split, labelled sampling and optimisers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64


def held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct texts with their ``label`` and text hash, ``key``.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Other label values, null texts and unknown
    ids are ignored. Conflicting labels for the same id or text resolve to 1. The sample depends
    only on the ids, not on how the tables are partitioned.
    """
    sampled_labels = (
        labels.filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("key", xxhash64("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def platt_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfident calibration on small samples."""
    n_positive = labels.sum()
    return np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float = 1e-2
) -> np.ndarray:
    """Fit a low-dimensional logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + ridge * weights
        hessian = features.T * (predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
    return weights


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
    damping: float = 1e-8,
) -> None:
    """Update the parameters in place with Adam, decaying the learning rate linearly to zero."""
    moments = [
        (np.zeros_like(parameter), np.zeros_like(parameter)) for parameter in parameters
    ]
    for step in range(1, n_steps + 1):
        step_size = rate * (1 - (step - 1) / n_steps) / (1 - 0.9**step)
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, gradient_fn(), moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + damping)
            )
