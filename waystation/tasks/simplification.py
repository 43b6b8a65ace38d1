"""Douglas-Peucker (1973) line simplification, computed for all tolerances at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def significances(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Return the minimum tolerance at which simplification drops each point of a polyline.

    The choice of split point does not depend on the tolerance. A point is therefore kept as long as
    the tolerance is below both its own distance and that of every ancestor split point.
    """
    thresholds = np.full(len(xs), np.inf)
    stack = [(0, len(xs) - 1, np.inf)]
    while stack:
        start, end, threshold = stack.pop()
        if end - start < 2:
            continue
        x = xs[start + 1 : end] - xs[start]
        y = ys[start + 1 : end] - ys[start]
        dx, dy = xs[end] - xs[start], ys[end] - ys[start]
        projection = np.clip((x * dx + y * dy) / (dx * dx + dy * dy or 1), 0, 1)
        distances = np.hypot(x - projection * dx, y - projection * dy)
        split_idx = start + 1 + int(distances.argmax())
        thresholds[split_idx] = threshold = min(threshold, distances.max())
        stack += [(start, split_idx, threshold), (split_idx, end, threshold)]
    return thresholds


def point_significance_column(xs: Column | str, ys: Column | str) -> Column:
    """Apply `significances` to polylines stored as arrays of x and y coordinates."""

    def compute_significances(xs_series: pd.Series, ys_series: pd.Series) -> pd.Series:
        return pd.Series(list(map(significances, xs_series, ys_series)), dtype=object)

    return pandas_udf(compute_significances, "array<double>")(xs, ys)
