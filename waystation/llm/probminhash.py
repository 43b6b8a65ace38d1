"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash" (2020), and Moulton and Jiang, "Maximally consistent sampling and the
Jaccard index of probability distributions" (2018).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waystation.llm.arrays import (
    changes,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    window_hashes,
)
from waystation.llm.texts import NON_SPACE, TextBuffer, split, token_hashes

# One text's sorted shingle hashes and their weights.
ShingleBag = tuple[np.ndarray, np.ndarray]

# An empty pivot, against which every shingle of a text counts as a difference.
EMPTY_BAG: ShingleBag = np.zeros(1, np.uint64), np.zeros(1, np.int64)

_ARRIVALS_PER_BATCH = 1 << 16


class Shingles(NamedTuple):
    """The sorted, distinct shingle hashes of each text, with their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_text(self, index: int) -> ShingleBag:
        text_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def weighted_shingles(block: pa.Array, width: int) -> Shingles:
    """Count shingles of ``width`` lowercase words. Shorter texts yield one, or none without words."""
    texts = TextBuffer.of(pc.utf8_lower(block))
    words = split(texts, NON_SPACE)
    word_hashes = token_hashes(texts, words)
    n_words = np.diff(words.offsets)
    n_padding = np.maximum(width - n_words, 0) * (n_words > 0)
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], n_padding), 0)
    n_shingles = np.maximum(n_words + n_padding - width + 1, 0)
    hashes = window_hashes(padded, width)[
        concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], n_shingles)
    ]
    offsets = lengths_to_offsets(n_shingles)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    run_starts = np.flatnonzero(changes(segment_ids(offsets), hashes))
    weights = np.diff(run_starts, append=len(hashes))
    return Shingles(hashes[run_starts], weights, np.searchsorted(run_starts, offsets))


def compute_signatures(shingles: Shingles, size: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``size`` registers for each text.

    Two texts match in a register with probability equal to their similarity. Each shingle generates
    a Poisson process, seeded by its hash with its weight as the rate, and each arrival is assigned
    to a random register. A register keeps the shingle that arrives first. Sampling stops for a
    shingle once its arrival time exceeds that of every register of its text, so most shingles in a
    long text are sampled only once.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * size, np.inf)
    signatures = np.zeros(n_texts * size, np.uint64)
    text_ids = segment_ids(shingles.offsets)
    last_arrivals = np.zeros(len(shingles.hashes))
    active, n_drawn = np.arange(len(text_ids)), 0
    while len(active):
        seeds = mix64(np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64))[
            :, None
        ]
        n_drawn += len(seeds)
        for batch in np.array_split(
            active, 1 + len(active) * len(seeds) // _ARRIVALS_PER_BATCH
        ):
            draws = mix64(shingles.hashes[batch] + seeds).view(np.int64)
            times = -np.log(((draws & 0xFFFFFFFFFF) + 0.5) / 2**40)
            times[0] += last_arrivals[batch]
            for row in range(1, len(times)):
                times[row] += times[row - 1]
            last_arrivals[batch] = times[-1]
            times = (times / shingles.weights[batch]).ravel()
            registers = (
                text_ids[batch] * size + ((draws >> 40 & 0xFFFFFF) * size >> 24)
            ).ravel()
            np.minimum.at(min_times, registers, times)
            min_indices = np.flatnonzero(times == min_times[registers])
            signatures[registers[min_indices]] = shingles.hashes[
                batch[min_indices % len(batch)]
            ]
        stop_times = min_times.reshape(n_texts, size).max(axis=1)
        active = active[
            last_arrivals[active] / shingles.weights[active]
            < stop_times[text_ids[active]]
        ]
    return signatures.reshape(n_texts, size)


def probability_jaccard(first: ShingleBag, second: ShingleBag) -> float:
    """Compute the exact probability Jaccard index of two shingle bags.

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]),
    and equals the Jaccard index when no shingle repeats. With shingles sorted by x / y, the first
    term is the larger one from i onwards, so cumulative sums give every denominator.
    """
    (hashes, weights), (other_hashes, other_weights) = first, second
    if not len(other_hashes):
        return 0.0
    positions = np.searchsorted(other_hashes[:-1], hashes)
    is_shared = other_hashes[positions] == hashes
    x = weights[is_shared]
    y = other_weights[positions[is_shared]]
    by_ratio = np.argsort(x / y, kind="stable")
    x, y = x[by_ratio], y[by_ratio]
    x_suffix_sum = weights.sum() - x.cumsum()
    y_prefix_sum = other_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


class PivotDifferences(NamedTuple):
    """The symmetric difference of a text and its pivot, plus one entry for all shared shingles.

    ``hashes`` are salted per pivot. ``weights`` are the shingles' counts in the pivot, or 1 if
    absent from it, and ``shares`` are their fractions of the text's total weight. ``need`` is the
    required overlap: if two texts meet the similarity threshold, the total weight of their common
    differences is at least the mean of their ``need`` values.
    """

    hashes: np.ndarray
    weights: np.ndarray
    shares: np.ndarray
    need: float


NO_DIFFERENCES = PivotDifferences(
    np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0), 0.0
)


def compute_pivot_differences(
    text: ShingleBag, pivot: ShingleBag, max_odds: float
) -> PivotDifferences:
    """Compute a text's differences from a pivot, for a threshold of 1 / (1 + ``max_odds``).

    If two texts meet the threshold, their odds (unshared weight over shared weight) sum to at most
    ``max_odds``. This bounds their set distance, with slack for actual weights above or below the
    assumed ones. Taking both texts' differences from the same pivot preserves that distance.
    """
    (hashes, weights), (pivot_hashes, pivot_weights) = text, pivot
    positions = np.searchsorted(pivot_hashes[:-1], hashes)
    is_shared = pivot_hashes[positions] == hashes
    pivot_only = np.delete(np.arange(len(pivot_hashes)), positions[is_shared])
    assumed_weights = np.where(is_shared, pivot_weights[positions], 1)
    excess = np.maximum(weights - assumed_weights, 0).sum()
    deficit = np.maximum(assumed_weights - weights, 0).sum()
    slack = (max_odds * (assumed_weights.sum() + 2 * excess) + 2 * deficit) / (
        2 + max_odds
    )
    diff_weights = np.concatenate(
        (assumed_weights[~is_shared], pivot_weights[pivot_only], [0])
    )
    text_weights = np.concatenate(
        (weights[~is_shared], np.zeros(len(pivot_only)), [weights[is_shared].sum()])
    )
    diff_hashes = np.concatenate(
        (hashes[~is_shared], pivot_hashes[pivot_only], [np.uint64(0)])
    )
    pivot_salt = mix64(pivot_hashes + pivot_weights.view(np.uint64)).sum()
    return PivotDifferences(
        diff_hashes + pivot_salt,
        diff_weights,
        text_weights / weights.sum(),
        diff_weights.sum() - slack,
    )
