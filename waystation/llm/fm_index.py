"""Per-shard FM-index with vectorised search over many sequences at once."""

from __future__ import annotations

import numpy as np

from waystation.llm.arrays import changes, lengths_to_offsets
from waystation.llm.suffixes import compute_lcp_array, sort_suffixes


class FMIndex:
    """An index over sequences of positive symbols. Each sequence has an ordinal; lower is older.

    The sequences and their suffix array are not retained. The index stores only the Burrows-Wheeler
    transform in a wavelet tree, the suffix tree topology down to ``depth`` symbols, and the ordinals.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray, depth: int
    ):
        text = np.insert(symbols, offsets[1:], 0)
        offsets = offsets + np.arange(len(offsets))
        suffix_array, _ = sort_suffixes(text, offsets)
        self._depth = depth
        self._transform = WaveletTree(text[suffix_array - 1])
        self._shared = np.append(compute_lcp_array(text, suffix_array, depth), 0)
        self._parents = _compute_lcp_intervals(self._shared)
        self._oldest = _RangeMinSparseTable(
            np.repeat(ordinals, np.diff(offsets))[suffix_array]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        """Return, per start position, the longest match length in any sequence of lower ordinal.

        Uses backward search. If a match cannot be extended by the next symbol, it is truncated on
        the right to its suffix tree parent and retried. Lengths are capped at the index depth.
        """
        statistics = np.zeros(len(symbols), np.int64)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        intervals = np.repeat(self._parents[:, :1], len(positions), axis=1)
        lengths = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(positions >= starts)):
            positions = positions[active]
            starts = starts[active]
            ordinals = ordinals[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            extended = self._transform.step_back(symbols[positions], intervals)
            is_match = extended[0] < extended[1]
            is_match[is_match] = (
                self._oldest.within(*extended[:, is_match]) < ordinals[is_match]
            )
            should_advance = is_match | (lengths == 0)
            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]], *intervals
            )
            intervals = np.where(
                is_match, extended, self._parents.take(boundary, axis=1)
            )
            statistics[positions] = lengths = np.where(
                is_match, lengths + 1, self._shared[boundary]
            )
            positions -= should_advance
        return np.minimum(statistics, self._depth)


class WaveletTree:
    """A wavelet tree that stores a sequence in about as many bits per symbol as its entropy.

    Each node splits its symbols into halves of similar total frequency, so frequent symbols have
    short paths. All nodes share one bit vector. A negative child is a leaf, encoded as the bitwise
    complement of its symbol's index in the alphabet.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        # Append an unused sentinel so the tree has a root even if all symbols are equal.
        self._alphabet = np.append(np.flatnonzero(counts), len(counts))
        self._n_smaller = cum_counts = lengths_to_offsets(
            np.append(counts[counts > 0], 0)
        )
        low = np.array([0])
        high = np.array([len(self._alphabet)])
        levels, n_nodes = [], 1
        while len(low):
            sizes = cum_counts[high] - cum_counts[low]
            middle = np.searchsorted(cum_counts, cum_counts[low] + sizes // 2).clip(
                low + 1, high - 1
            )
            bits = sequence >= np.repeat(self._alphabet[middle], sizes)
            low = np.concatenate((low, middle))
            high = np.concatenate((middle, high))
            is_internal = high - low > 1
            children = np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, ~low)
            levels.append(
                (bits, sizes, self._alphabet[middle], children.reshape(2, -1).T.ravel())
            )
            sequence = np.concatenate(
                (sequence.compress(~bits), sequence.compress(bits))
            )
            sequence = sequence[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        bits, sizes, self._pivots, self._children = map(np.concatenate, zip(*levels))
        self.n_bits = len(bits)
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._words))
        self._starts = lengths_to_offsets(sizes)
        self._ones_before_node = self._ones_before(self._starts)

    def step_back(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step: return each pattern's interval after prepending a symbol.

        ``intervals`` holds the start and exclusive end rows in the suffix array. A pattern that
        does not occur gets an empty interval.
        """
        result = np.zeros(intervals.shape, np.int64)
        query_ids = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            n_ones = (
                self._ones_before(self._starts[nodes] + intervals)
                - self._ones_before_node[nodes]
            )
            goes_right = symbols >= self._pivots[nodes]
            intervals = np.where(goes_right, n_ones, intervals - n_ones)
            nodes = self._children[2 * nodes + goes_right]
            if len(at_leaf := np.flatnonzero(nodes < 0)):
                leaves = ~nodes[at_leaf]
                in_alphabet = self._alphabet[leaves] == symbols[at_leaf]
                result[:, query_ids[at_leaf]] = (
                    self._n_smaller[leaves] + intervals[:, at_leaf]
                ) * in_alphabet
                active = np.flatnonzero(nodes >= 0)
                query_ids = query_ids[active]
                nodes = nodes[active]
                symbols = symbols[active]
                intervals = intervals.take(active, axis=1)
        return result

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_index = positions >> 6
        low_bits_mask = ~(-1 << (positions & 63)).view(np.uint64)
        return self._ones_before_word[word_index] + np.bitwise_count(
            self._words[word_index] & low_bits_mask
        )


class _RangeMinSparseTable:
    """A sparse table for range minimum queries, precomputed for ranges of power-of-two length."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.min_scalar_type(values.max()))
        self._table = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._table)):
            prev_level = self._table[level - 1]
            step = 1 << (level - 1)
            np.minimum(
                prev_level[:-step], prev_level[step:], out=self._table[level, :-step]
            )

    def within(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._table[level, starts], self._table[level, ends - (1 << level)]
        )


def _compute_lcp_intervals(shared: np.ndarray) -> np.ndarray:
    """Return each row's LCP interval: the rows starting with its common prefix with the prior row."""
    intervals = np.repeat([[0], [len(shared) - 1]], len(shared), axis=1)
    rows = np.arange(len(shared))
    for depth in range(shared.max()):
        rows = rows[shared[rows] > depth]
        run_starts = np.flatnonzero(changes(rows - np.arange(len(rows))))
        run_lengths = np.diff(run_starts, append=len(rows))
        intervals[0, rows] = np.repeat(rows[run_starts] - 1, run_lengths)
        intervals[1, rows] = np.repeat(rows[run_starts] + run_lengths, run_lengths)
    return intervals
