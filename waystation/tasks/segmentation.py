"""Change-point segmentation of integer series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Segmentations are ranked by a bit-packed score: (cost, segment count, end of first segment).
_FIELD_BITS = 20
_RUN_COUNT_UNIT = 1 << _FIELD_BITS
_UNIT_COST = 1 << 2 * _FIELD_BITS


def find_segment_boundaries(values: np.ndarray, penalty: int) -> list[int]:
    """Return the boundaries of the minimum-cost segmentation, starting at 0.

    Values must be positive and sum to less than 2**20. Each segment costs ``penalty`` plus the sum
    of absolute deviations from its median. Ties prefer fewer segments, then earlier boundaries.

    The median is a segment's optimal level and can be chosen from the input values. A backward
    dynamic programming pass therefore only needs to track, for each distinct value, the best
    segmentation whose first segment has that level. The bound on the sum allows fewer than 1,500
    distinct values, so the running time is linear.
    """
    levels = np.unique(values).astype(np.int64)
    packed_penalty = min(penalty, int(values.sum())) * _UNIT_COST + _RUN_COUNT_UNIT
    level_scores = np.full(len(levels), np.iinfo(np.int64).max)
    best_score = 0
    segment_ends = [0] * len(values)
    for i in reversed(range(len(values))):
        np.minimum(
            level_scores,
            best_score - best_score % _RUN_COUNT_UNIT + packed_penalty + i + 1,
            out=level_scores,
        )
        level_scores += np.abs(levels - values[i]) * _UNIT_COST
        best_score = int(level_scores.min())
        segment_ends[i] = best_score % _RUN_COUNT_UNIT
    boundaries = [0]
    while boundaries[-1] < len(values):
        boundaries.append(segment_ends[boundaries[-1]])
    return boundaries


def gap_segment_boundaries_column(times: Column | str, penalty: int) -> Column:
    """Apply `find_segment_boundaries` to the gaps in each array of increasing clock times."""

    def compute_boundaries(series: pd.Series) -> pd.Series:
        return series.map(lambda secs: find_segment_boundaries(np.diff(secs), penalty))

    return pandas_udf(compute_boundaries, "array<int>")(times)
