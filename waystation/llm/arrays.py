"""NumPy helpers for variable-length sequences stored in one flat array.

``offsets`` always holds the start index of each sequence, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

# The multipliers of the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks of at most ``max_length`` elements.

    Returns the source range index, start and length of each chunk.
    """
    n_chunks = -(-lengths // max_length)
    range_ids = np.repeat(np.arange(len(starts)), n_chunks)
    chunk_offsets = concat_ranges(0, n_chunks) * max_length
    return (
        range_ids,
        starts[range_ids] + chunk_offsets,
        np.minimum(lengths[range_ids] - chunk_offsets, max_length),
    )


def iter_blocks(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` ranges of sequences that total at most ``max_size`` elements.

    A sequence longer than ``max_size`` is yielded as its own block.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(segment_ids_at(offsets, offsets[start] + max_size)))
        yield start, end
        start = end


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is True inside any of the ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When a key and its index fit in one int64, sorting the packed values is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` elements to one value.

    ``combine`` merges the results of two sub-windows, which may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` elements."""
    return reduce_windows(values.astype(np.uint64, copy=False), width, hash_pairs)


def window_counts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Count the sliding windows of ``width`` elements in each sequence."""
    return np.maximum(np.diff(offsets) - width + 1, 0)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    hashes = first * _MIX_1
    hashes += second
    hashes *= _MIX_2
    hashes ^= hashes >> 32
    return hashes
