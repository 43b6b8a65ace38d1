"""Suffix arrays for sequences that fit in a single task's memory."""

from __future__ import annotations

import math

import numpy as np

from waystation.llm.arrays import changes, stable_argsort


def sort_suffixes(
    symbols: np.ndarray, offsets: np.ndarray, depth: float = math.inf
) -> tuple[np.ndarray, np.ndarray]:
    """Return the generalised suffix array of the sequences and the suffix rank at each position.

    Suffixes stop at sequence boundaries, and equal suffixes have equal ranks. Suffixes that share
    their first ``depth`` symbols may be treated as equal. Uses prefix doubling, where each pass
    sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    rows = suffixes = np.arange(size)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - rows
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    keys, width = _pack_leading_symbols(symbols, suffix_lengths)
    while len(rows):
        key_order = stable_argsort(keys)
        suffixes = suffixes[key_order]
        is_group_start = changes(keys[key_order])
        group_starts = np.maximum.accumulate(rows * is_group_start)
        suffix_array[rows], ranks[suffixes] = suffixes, group_starts
        if width >= depth:
            break
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = np.flatnonzero(~is_singleton & (suffix_lengths[suffixes] >= width))
        rows, suffixes = rows[tied], suffixes[tied]
        next_ranks = (ranks.take(suffixes + width, mode="clip") + 1) * (
            suffix_lengths[suffixes] > width
        )
        keys = group_starts[tied] * (size + 1) + next_ranks
        width *= 2
    return suffix_array, ranks


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor, up to ``limit``.

    Symbol 0 terminates every sequence and never matches. If two adjacent suffixes remain adjacent
    after dropping their first symbol, their LCP is derived from that pair's, which avoids long
    comparisons of duplicated text.
    """
    size = len(suffix_array)
    predecessor = np.empty(size, np.int64)
    predecessor[suffix_array] = np.append(len(symbols) - 1, suffix_array[:-1])
    first_symbol_matches = (symbols[:size] == symbols[predecessor]) & (
        symbols[:size] != 0
    )
    is_reducible = first_symbol_matches & np.append(
        predecessor[1:] == predecessor[:-1] + 1, False
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = irreducible.copy()
    active = np.flatnonzero(first_symbol_matches[irreducible])
    positions = irreducible[active]
    pred_positions = predecessor[positions]
    for _ in range(limit):
        positions = positions + 1
        pred_positions = pred_positions + 1
        match_ends[active] = positions
        next_symbols = symbols[positions]
        matching = np.flatnonzero(
            (next_symbols == symbols[pred_positions]) & (next_symbols != 0)
        )
        active = active[matching]
        positions = positions[matching]
        pred_positions = pred_positions[matching]
    lengths = np.repeat(match_ends, np.diff(irreducible, prepend=-1)) - np.arange(size)
    return np.minimum(lengths, limit)[suffix_array]


def _pack_leading_symbols(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, int]:
    """Bit-pack each suffix's leading symbols into a sort key. Return the keys and symbols per key."""
    codes = np.cumsum(np.bincount(symbols) > 0)
    bits = int(codes.max(initial=1)).bit_length()
    width = max(1, (63 - len(symbols).bit_length()) // bits)
    padded = np.concatenate((codes[symbols], np.zeros(width, np.int64)))
    keys = np.zeros(len(symbols), np.int64)
    for shift in range(width):
        keys <<= bits
        keys |= padded[shift : shift + len(symbols)]
    excess_bits = bits * np.maximum(width - suffix_lengths, 0)
    return keys >> excess_bits << excess_bits, width
