"""Find crossings between two lists of line segments and aggregate them by owner pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waystation.tasks.labels import changes

_MAX_LEAF_SEGMENTS = 16
_MAX_LEAF_TESTS = 1 << 14
_CROSSING_BATCH_SIZE = 1 << 20


def tally_crossings(
    batches: Iterator[pa.RecordBatch], margin: float
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates of the crossings in each row's cell, by owner pair ``a`` < ``b``.

    Each holds the crossing count ``n`` and the lexicographically smallest point (``x``, ``y``).
    A cell includes only its west and south boundaries, so no crossing is counted twice.
    """
    for batch in batches:
        for row in range(len(batch)):
            left_segments, right_segments = (
                batch[name][row].values for name in ("ones", "others")
            )
            west, south, cell_size = (
                batch[name][row].as_py() for name in ("west", "south", "side")
            )
            block = _SegmentBlock(
                pa.concat_arrays([left_segments, right_segments]),
                np.array([west, south]),
                cell_size,
                margin,
            )
            buffer, n_buffered = [], 0
            for crossings in block.search(
                *np.split(np.arange(len(block.clan)), [len(left_segments)])
            ):
                buffer.append(crossings)
                if (
                    n_buffered := n_buffered + len(crossings[0])
                ) > _CROSSING_BATCH_SIZE:
                    yield block.tally(buffer)
                    buffer, n_buffered = [], 0
            if n_buffered:
                yield block.tally(buffer)


class _SegmentBlock:
    def __init__(
        self,
        segments: pa.StructArray,
        cell_origin: np.ndarray,
        cell_size: float,
        margin: float,
    ):
        self._low = cell_origin
        self._high = cell_origin + cell_size
        self._margin = margin
        self._ends = np.stack(
            [segments.field(coord).to_numpy() for coord in ("x1", "y1", "x2", "y2")]
        )
        self._number = segments.field("segment").to_numpy()
        # Rank the segment groups (``clan``) with the main group first. Each pair is tested only
        # with its earlier group on the left.
        group_rank = np.unique(segments.field("clan").to_numpy(), return_inverse=True)[
            1
        ]
        self.clan = np.where(
            segments.field("is_main").to_numpy(zero_copy_only=False), -1, group_rank
        )
        owners = segments.field("owners")
        self._names = owners.flatten().unique().sort()
        self._owners = (
            pc.index_in(owners.flatten(), self._names).to_numpy().astype(np.int64)
        )
        self._n_owners = pc.list_value_length(owners).to_numpy()
        self._first_owner = np.cumsum(self._n_owners) - self._n_owners

    def search(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find crossings by recursively bisecting ``right`` until it can be tested pairwise.

        Each step prunes the ``left`` segments that miss the bounding box of ``right``.
        """
        endpoints = self._ends[:, right].reshape(2, 2, -1)
        bbox_min = np.maximum(endpoints.min(axis=(0, 2)), self._low) - self._margin
        bbox_max = np.minimum(endpoints.max(axis=(0, 2)), self._high) + self._margin
        left = left[_intersects_box(self._ends.take(left, axis=1), bbox_min, bbox_max)]
        if len(right) > _MAX_LEAF_SEGMENTS and len(left) * len(right) > _MAX_LEAF_TESTS:
            doubled_midpoints = endpoints.sum(axis=0)
            order = np.argsort(
                doubled_midpoints[np.ptp(doubled_midpoints, axis=1).argmax()]
            )
            for half in np.array_split(right[order], 2):
                yield from self.search(left, half)
        elif len(left):
            lines = self._ends.take(left, axis=1)[:, None]
            is_candidate = self.clan[left] < self.clan[right, None]
            right_idx, left_idx = np.nonzero(
                is_candidate & _separates_endpoints(lines, self._ends[:, right, None])
            )
            yield from self._by_owners(
                *self._crossings(left[left_idx], right[right_idx])
            )

    def tally(self, crossings: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        pair_ids, x, y = map(np.concatenate, zip(*crossings))
        order = np.argsort(pair_ids)
        pair_ids = pair_ids[order]
        x = x[order]
        y = y[order]
        pair_offsets = np.flatnonzero(changes(pair_ids))
        counts = np.diff(pair_offsets, append=len(pair_ids))
        min_x = np.minimum.reduceat(x, pair_offsets)
        min_y = np.minimum.reduceat(
            np.where(x == np.repeat(min_x, counts), y, np.inf), pair_offsets
        )
        owner_a, owner_b = map(
            self._names.take, np.divmod(pair_ids[pair_offsets], len(self._names))
        )
        return pa.record_batch(
            {"a": owner_a, "b": owner_b, "n": counts, "x": min_x, "y": min_y}
        )

    def _crossings(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the segment pairs that cross within the cell, with their intersection points.

        Each point is interpolated along the segment with the lower ID.
        """
        is_crossing = _separates_endpoints(
            self._ends.take(right, axis=1), self._ends.take(left, axis=1)
        )
        left = left[is_crossing]
        right = right[is_crossing]
        left, right = np.where(
            self._number[left] < self._number[right], (left, right), (right, left)
        )
        a = self._ends.take(left, axis=1)
        b = self._ends.take(right, axis=1)
        start_orient = _orientation(b, *a[:2])
        end_orient = _orientation(b, *a[2:])
        points = a[:2] + start_orient / (start_orient - end_orient) * (a[2:] - a[:2])
        is_valid = (self._low[:, None] <= points) & (points < self._high[:, None])
        for segment, other in ((a, b), (b, a)):
            is_valid &= np.minimum(segment[:2], segment[2:]) <= np.maximum(
                other[:2], other[2:]
            )
        is_valid = is_valid.all(axis=0)
        return left[is_valid], right[is_valid], *points[:, is_valid]

    def _by_owners(
        self, left: np.ndarray, right: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        pair_counts = self._n_owners[left] * self._n_owners[right]
        batch_size = _CROSSING_BATCH_SIZE // pair_counts.max(initial=1) + 1
        for offset in range(0, len(pair_counts), batch_size):
            batch_counts = pair_counts[offset : offset + batch_size]
            crossing_idx = np.repeat(np.arange(len(batch_counts)), batch_counts)
            pair_idx = (
                np.arange(len(crossing_idx))
                - (np.cumsum(batch_counts) - batch_counts)[crossing_idx]
            )
            crossing_idx += offset
            left_owner_idx, right_owner_idx = np.divmod(
                pair_idx, self._n_owners[right[crossing_idx]]
            )
            a = self._owners[self._first_owner[left[crossing_idx]] + left_owner_idx]
            b = self._owners[self._first_owner[right[crossing_idx]] + right_owner_idx]
            yield np.minimum(a, b) * len(self._names) + np.maximum(a, b), x[
                crossing_idx
            ], y[crossing_idx]


def _orientation(line: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = line
    return (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)


def _separates_endpoints(line: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Return whether the segment's endpoints lie strictly on opposite sides of the line."""
    start_orient = _orientation(line, *segment[:2])
    end_orient = _orientation(line, *segment[2:])
    return (start_orient < 0) & (end_orient > 0) | (start_orient > 0) & (end_orient < 0)


def _intersects_box(
    segments: np.ndarray, bbox_min: np.ndarray, bbox_max: np.ndarray
) -> np.ndarray:
    x1, y1, x2, y2 = segments
    half_width, half_height = (bbox_max - bbox_min) / 2
    projected_radius = np.abs(x2 - x1) * half_height + np.abs(y2 - y1) * half_width
    return (
        (x1 <= bbox_max[0])
        & (x2 >= bbox_min[0])
        & (np.minimum(y1, y2) <= bbox_max[1])
        & (np.maximum(y1, y2) >= bbox_min[1])
        & (
            np.abs(_orientation(segments, *(bbox_min + bbox_max) / 2))
            <= projected_radius
        )
    )
