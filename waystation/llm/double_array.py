"""A double-array trie with vectorised NumPy construction and lookup.

See Aoe, "An efficient digital search algorithm by using a double-array structure" (1989).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from waystation.llm.arrays import changes, lengths_to_offsets

DEAD, _ROOT = 0, 1

_ALPHABET_SIZE = 256
_SLOT_BYTES = 8
# The most edges a state may have to be interleaved with other states, and the attempts it gets.
_MAX_SPARSE_EDGES = 12
_MAX_PLACEMENT_ATTEMPTS = 24


class DoubleArrayTrie(NamedTuple):
    """A trie over keys of ``depth`` positive symbols, each encoded as ``width`` bytes.

    Byte c transitions from state s to ``base[s] + c`` if ``check`` at that slot is s. States
    numbered ``first_accepting`` or higher are accepting states, which mark the end of a key.
    """

    base: np.ndarray
    check: np.ndarray
    depth: int
    width: int
    first_accepting: int

    def match(self, symbols: np.ndarray) -> np.ndarray:
        """Return the accepting state of the key starting at each position, or `DEAD` if none does."""
        positions = np.flatnonzero(symbols[: max(len(symbols) - self.depth + 1, 0)])
        states = np.full(len(positions), _ROOT, np.int32)
        for level in range(self.depth):
            next_symbols = symbols[level:].take(positions)
            for shift in range(8 * self.width - 8, -1, -8):
                targets = self.base.take(states) + (next_symbols >> shift & 255)
                states = targets * (self.check.take(targets) == states)
            active = np.flatnonzero(states)
            positions = positions.take(active)
            states = states.take(active)
        matches = np.full(len(symbols), DEAD, np.int32)
        matches[positions] = states
        return matches

    def spell(self, states: np.ndarray) -> np.ndarray:
        """Reconstruct the keys of the given accepting states, one per row."""
        keys = np.zeros((len(states), self.depth), np.int32)
        for level in reversed(range(self.depth)):
            for shift in range(0, 8 * self.width, 8):
                parents = self.check[states]
                keys[:, level] |= (states - self.base[parents]) << shift
                states = parents
        return keys


def build_trie(
    keys: np.ndarray, n_symbols: int, max_bytes: int
) -> DoubleArrayTrie | None:
    """Build a trie from one or more rows of symbols in the range 1 to ``n_symbols``.

    Returns None if the trie would exceed ``max_bytes``.
    """
    width = -(-n_symbols.bit_length() // 8)
    keys = keys[np.lexsort(keys.T[::-1])]
    base = np.zeros(_ALPHABET_SIZE, np.int32)
    check = np.full(_ALPHABET_SIZE, -1, np.int32)
    states = np.full(len(keys), _ROOT)
    for column in keys.T:
        for shift in range(8 * width - 8, -1, -8):
            is_new_edge = changes(states, labels := column >> shift & 255)
            parents = states[is_new_edge]
            labels = labels[is_new_edge]
            level_start = len(base)
            slots = level_start + _assign_slots(parents, labels)
            if (slots.max() + 1 + _ALPHABET_SIZE) * _SLOT_BYTES > max_bytes:
                return None
            base, check = _grow_arrays(base, check, slots.max() + 1 - level_start)
            base[parents], check[slots] = slots - labels, parents
            states = slots[np.cumsum(is_new_edge) - 1]
    return DoubleArrayTrie(
        *_grow_arrays(base, check, _ALPHABET_SIZE), keys.shape[1], width, level_start
    )


def _grow_arrays(
    base: np.ndarray, check: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.pad(base, (0, n_slots)), np.pad(check, (0, n_slots), constant_values=-1)


def _assign_slots(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign a unique slot to each sorted edge, spacing sibling edges by their label differences.

    Sparse parents try random offsets in parallel and retry on collision. The remaining multi-edge
    parents each get a dedicated slot range, and single-edge parents then fill the gaps.
    """
    first_edges = np.flatnonzero(is_first_edge := changes(parents))
    parent_ids = np.cumsum(is_first_edge) - 1
    n_edges = np.diff(first_edges, append=len(parents))
    label_offsets = labels - labels[first_edges][parent_ids]
    start_slots = np.full(len(first_edges), -1)
    pending = np.flatnonzero(
        ((n_edges > 1) & (n_edges <= _MAX_SPARSE_EDGES))[parent_ids]
    )
    max_start = 2 * len(pending)
    rng = np.random.default_rng(0)
    slot_owners = np.full(max_start + _ALPHABET_SIZE, -1)
    for _ in range(_MAX_PLACEMENT_ATTEMPTS):
        group_ids = np.cumsum(is_group_start := changes(parent_ids[pending])) - 1
        candidate_starts = rng.integers(max_start + 1, size=is_group_start.sum())[
            group_ids
        ]
        candidate_slots = candidate_starts + label_offsets[pending]
        is_free = slot_owners[candidate_slots] < 0
        slot_owners[candidate_slots[is_free]] = pending[is_free]
        owns_slot = slot_owners[candidate_slots] == pending
        is_placed = (np.bincount(group_ids, ~owns_slot) == 0)[group_ids]
        slot_owners[candidate_slots[owns_slot & ~is_placed]] = -1
        start_slots[parent_ids[pending[is_placed]]] = candidate_starts[is_placed]
        pending = pending[~is_placed]

    unplaced = np.flatnonzero((start_slots < 0) & (n_edges > 1))
    range_offsets = len(slot_owners) + lengths_to_offsets(
        label_offsets[first_edges[unplaced] + n_edges[unplaced] - 1] + 1
    )
    start_slots[unplaced] = range_offsets[:-1]
    slots = start_slots[parent_ids] + label_offsets
    is_single_edge = n_edges[parent_ids] == 1
    is_gap = np.ones(range_offsets[-1] + is_single_edge.sum(), bool)
    is_gap[slots[~is_single_edge]] = False
    slots[is_single_edge] = np.flatnonzero(is_gap)[: is_single_edge.sum()]
    return slots
