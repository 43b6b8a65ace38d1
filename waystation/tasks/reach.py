"""Count the stations reachable from each origin, both locally and via hubs.

A journey uses the same bit-packed encoding as a ride, with its station pair ID in the high bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waystation.tasks.labels import changes, matches

_ORIGIN_BATCH_SIZE = 64
_RIDE_BATCH_SIZE = 1 << 20
_TARGET_BATCH_SIZE = 4096
_UNREACHABLE = 2**31 - 1


def search_cell(
    stations: pa.Table,
    limits: Sequence[int],
    end_secs: int,
    change_secs: int,
    clock_bits: int,
) -> pa.Table:
    """Return the journeys to hubs (``ways``) and local ``counts`` for each origin in a cell.

    Each count is the number of other stations reachable within a time limit only without a hub
    transfer, minus one if the origin itself is reachable via a hub. Add it to the via-hub count.
    """
    cell = _Cell(stations.sort_by("node"), max(limits), change_secs, clock_bits)
    batch_size = max(
        min(_ORIGIN_BATCH_SIZE, (1 << 62 - 2 * clock_bits) // len(stations)), 1
    )
    origin_batches = np.split(
        cell.origins, np.arange(batch_size, len(cell.origins), batch_size)
    )
    return pa.Table.from_batches(
        [cell.counts(origins, limits, end_secs) for origins in origin_batches]
    )


class _Cell:
    def __init__(
        self, stations: pa.Table, max_duration: int, change_secs: int, clock_bits: int
    ):
        self._longest = max_duration
        self._change_secs = change_secs
        self._bits = clock_bits
        self._nodes = stations["node"].to_numpy()
        self._is_hub = stations["is_hub"].to_numpy()
        self.origins = np.flatnonzero(stations["is_origin"].to_numpy())

        src, lines = _flatten_lists(stations["lines"].combine_chunks())
        dst = np.searchsorted(self._nodes, lines["next"].to_numpy()) % len(self._nodes)
        is_in_cell = self._nodes[dst] == lines["next"].to_numpy()
        timetables = lines["board"].filter(is_in_cell)
        edges, edge_idx = np.unique(
            (src * len(self._nodes) + dst)[is_in_cell], return_inverse=True
        )
        self._tail, self._head = np.divmod(edges, len(self._nodes))
        ride_edge_idx = np.repeat(edge_idx, pc.list_value_length(timetables).to_numpy())
        self._rides = ride_edge_idx << 2 * clock_bits | timetables.flatten().to_numpy()
        edge_idx, departure, arrival = self._unpacked(self._unbeaten(self._rides))
        self._departures = np.append((edge_idx << 32) + departure, len(edges) << 32)
        self._arrivals = np.append(arrival, _UNREACHABLE)
        self._journeys_at_once = (
            _RIDE_BATCH_SIZE // np.bincount(self._tail).max(initial=1) + 1
        )

        target_idx, hub_journeys = _flatten_lists(stations["ways"].combine_chunks())
        hub_idx = np.searchsorted(self._nodes, hub_journeys["hub"].to_numpy()) % len(
            self._nodes
        )
        packed_journeys = self._packed(
            np.cumsum(self._is_hub)[hub_idx] * len(self._nodes) + target_idx,
            *_get_departures_and_arrivals(hub_journeys),
        )
        self._from_hubs = self._unbeaten(
            packed_journeys[self._nodes[hub_idx] == hub_journeys["hub"].to_numpy()]
        )

    def counts(
        self, origins: np.ndarray, limits: Sequence[int], end_secs: int
    ) -> pa.RecordBatch:
        n_nodes = len(self._nodes)
        origin_range = np.arange(len(origins))
        pair_ids, departure, arrival = self._unpacked(self._journeys(origins, end_secs))
        origin_idx, node_idx = np.divmod(pair_ids, n_nodes)
        unique_pairs = np.union1d(pair_ids, origin_range * n_nodes + origins)
        pair_origin, pair_target = np.divmod(unique_pairs, n_nodes)
        local_duration, via_hub_duration = np.full((2, len(unique_pairs)), _UNREACHABLE)
        np.minimum.at(
            local_duration, np.searchsorted(unique_pairs, pair_ids), arrival - departure
        )
        local_duration[pair_target == origins[pair_origin]] = _UNREACHABLE

        hub_journey_idx = np.flatnonzero(self._is_hub[node_idx])
        pair_idx, journey_idx = matches(pair_origin, origin_idx[hub_journey_idx])
        journey_idx = hub_journey_idx[journey_idx]
        onward_pair_ids, onward_departure, onward_arrival = self._unpacked(
            self._from_hubs
        )
        target_arrival = _find_next_arrival(
            np.append((onward_pair_ids << 32) + onward_departure, 1 << 62),
            np.append(onward_arrival, _UNREACHABLE),
            np.cumsum(self._is_hub)[node_idx[journey_idx]] * n_nodes
            + pair_target[pair_idx],
            arrival[journey_idx] + self._change_secs,
        )
        np.minimum.at(
            via_hub_duration, pair_idx, target_arrival - departure[journey_idx]
        )

        def count_by_origin(mask: np.ndarray) -> np.ndarray:
            return np.bincount(pair_origin[mask], minlength=len(origins))

        counts = [
            count_by_origin((local_duration <= limit) & (via_hub_duration > limit))
            - count_by_origin(
                (pair_target == origins[pair_origin]) & (via_hub_duration <= limit)
            )
            for limit in limits
        ]
        hub_journeys = {
            "hub": self._nodes[node_idx[hub_journey_idx]],
            "departure": departure[hub_journey_idx].astype(np.int32),
            "arrival": arrival[hub_journey_idx].astype(np.int32),
        }
        offsets = np.searchsorted(
            origin_idx[hub_journey_idx], np.arange(len(origins) + 1)
        ).astype(np.int32)
        journeys_by_origin = pa.ListArray.from_arrays(
            offsets, pa.record_batch(hub_journeys).to_struct_array()
        )
        return pa.record_batch(
            {
                "node": self._nodes[origins],
                "counts": _matrix_to_list_array(np.column_stack(counts)),
                "ways": journeys_by_origin,
            }
        )

    def _journeys(self, origins: np.ndarray, end_secs: int) -> np.ndarray:
        """Return the Pareto-optimal journeys from the given origins.

        Hubs have no outgoing edges in a cell, so journeys that reach one end there.
        """
        edge_idx, departure, arrival = self._unpacked(self._rides)
        origin_idx = np.searchsorted(origins, self._tail[edge_idx]) % len(origins)
        first_rides = self._packed(
            origin_idx * len(self._nodes) + self._head[edge_idx], departure, arrival
        )
        is_valid_start = (origins[origin_idx] == self._tail[edge_idx]) & (
            departure < end_secs
        )
        frontier = best = self._unbeaten(first_rides[is_valid_start])
        while len(frontier):
            previous_best = best
            for offset in range(0, len(frontier), self._journeys_at_once):
                extended = self._onward(
                    frontier[offset : offset + self._journeys_at_once]
                )
                best = self._unbeaten(np.concatenate((best, extended)))
            frontier = best[
                previous_best[np.searchsorted(previous_best, best) % len(previous_best)]
                != best
            ]
        return best

    def _onward(self, journeys: np.ndarray) -> np.ndarray:
        pair_ids, departure, arrival = self._unpacked(journeys)
        node_idx = pair_ids % len(self._nodes)
        journey_idx, edge_idx = matches(node_idx, self._tail)
        earliest_departure = arrival[journey_idx] + self._change_secs
        next_arrival = _find_next_arrival(
            self._departures, self._arrivals, edge_idx, earliest_departure
        )
        valid_idx = np.flatnonzero(
            next_arrival <= departure[journey_idx] + self._longest
        )
        journey_idx = journey_idx[valid_idx]
        dst = self._head[edge_idx[valid_idx]]
        return self._packed(
            (pair_ids - node_idx)[journey_idx] + dst,
            departure[journey_idx],
            next_arrival[valid_idx],
        )

    def _unbeaten(self, journeys: np.ndarray) -> np.ndarray:
        journeys = np.sort(journeys)
        pair_ids, departure, _ = self._unpacked(journeys)
        return journeys[
            changes(np.maximum.accumulate((pair_ids << self._bits) + departure))
        ]

    def _packed(
        self, pair_ids: np.ndarray, departure: np.ndarray, arrival: np.ndarray
    ) -> np.ndarray:
        return (((pair_ids << self._bits) + arrival + 1) << self._bits) - 1 - departure

    def _unpacked(
        self, journeys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = (1 << self._bits) - 1
        return (
            journeys >> 2 * self._bits,
            ~journeys & mask,
            journeys >> self._bits & mask,
        )


def count_tiles(
    batches: Iterator[pa.RecordBatch], limits: Sequence[int], change_secs: int
) -> Iterator[pa.RecordBatch]:
    """For each row, count the ``targets`` its ``origins`` reach via a hub within each time limit."""
    for batch in batches:
        for row in range(len(batch)):
            origins, targets = (
                batch[name][row].values for name in ("origins", "targets")
            )
            origin_idx, journeys = _flatten_lists(origins.field("ways"))
            departure, arrival = _get_departures_and_arrivals(journeys)
            hubs, hub_idx = np.unique(journeys["hub"].to_numpy(), return_inverse=True)
            journey_idx, limit_idx = np.nonzero(
                (arrival + change_secs - departure)[:, None] <= limits
            )
            windows = (
                origin_idx[journey_idx] * len(limits) + limit_idx,
                (hub_idx[journey_idx] << 32) + arrival[journey_idx] + change_secs,
                departure[journey_idx] + np.array(limits)[limit_idx],
            )
            counts = np.zeros(len(origins) * len(limits), np.int64)
            for offset in range(0, len(targets), _TARGET_BATCH_SIZE):
                target_batch = targets.field("ways").slice(offset, _TARGET_BATCH_SIZE)
                counts += _count_reachable_targets(
                    len(counts), *windows, hubs, target_batch
                )
            yield pa.record_batch(
                {
                    "node": origins.field("node"),
                    "counts": _matrix_to_list_array(counts.reshape(len(origins), -1)),
                }
            )


def _count_reachable_targets(
    n_groups: int,
    group_ids: np.ndarray,
    window_start_keys: np.ndarray,
    deadlines: np.ndarray,
    hubs: np.ndarray,
    targets: pa.Array,
) -> np.ndarray:
    """For each group, count the targets with a journey inside any of the group's time windows.

    Sweeps each hub's departures from latest to earliest, tracking targets in one bitset per group.
    """
    target_idx, journeys = _flatten_lists(targets)
    departure, arrival = _get_departures_and_arrivals(journeys)
    hub_idx = np.searchsorted(hubs, journeys["hub"].to_numpy()) % len(hubs)
    departure_keys = (hub_idx << 32) + departure
    order = np.flatnonzero(hubs[hub_idx] == journeys["hub"].to_numpy())
    order = order[np.argsort(departure_keys[order])]
    target_idx = target_idx[order]
    arrival = arrival[order].astype(np.int32)
    unique_keys, journey_offsets = np.unique(
        np.append(departure_keys[order], 1 << 62), return_index=True
    )

    next_departure_idx = np.searchsorted(unique_keys, window_start_keys)
    valid_idx = np.flatnonzero(
        unique_keys[next_departure_idx] >> 32 == window_start_keys >> 32
    )
    # Deduplicate by (departure, group). A group's windows are sorted, so the last one ends latest.
    _, last_idx = np.unique(
        ((next_departure_idx << 32) + group_ids)[valid_idx[::-1]], return_index=True
    )
    valid_idx = valid_idx[::-1][last_idx]
    group_ids = group_ids[valid_idx]
    deadlines = deadlines[valid_idx].astype(np.int32)
    window_offsets = np.searchsorted(
        next_departure_idx[valid_idx], np.arange(len(unique_keys))
    )

    earliest_arrival = np.full(-(-len(targets) // 64) * 64, _UNREACHABLE, np.int32)
    reachable_bits = np.zeros((n_groups, len(earliest_arrival) // 64), np.uint64)
    sweep_steps = zip(
        pairwise(unique_keys >> 32), pairwise(journey_offsets), pairwise(window_offsets)
    )
    for (current_hub, next_hub), journey_slice, window_slice in reversed(
        list(sweep_steps)
    ):
        journey_slice = slice(*journey_slice)
        window_slice = slice(*window_slice)
        if current_hub != next_hub:
            earliest_arrival[:] = _UNREACHABLE
        np.minimum.at(
            earliest_arrival, target_idx[journey_slice], arrival[journey_slice]
        )
        if window_slice.start < window_slice.stop:
            unique_deadlines, deadline_idx = np.unique(
                deadlines[window_slice], return_inverse=True
            )
            on_time_bits = np.packbits(
                earliest_arrival <= unique_deadlines[:, None], axis=1
            ).view(np.uint64)
            reachable_bits[group_ids[window_slice]] |= on_time_bits[deadline_idx]
    return _count_set_bits(reachable_bits).sum(axis=1, dtype=np.int64)


def _find_next_arrival(
    departure_keys: np.ndarray,
    arrivals: np.ndarray,
    edge_idx: np.ndarray,
    earliest_departure: np.ndarray,
) -> np.ndarray:
    """Return the arrival time of the next ride on each edge, or ``_UNREACHABLE`` if there is none.

    Departure keys store the edge index in their upper 32 bits.
    """
    ride_idx = np.searchsorted(departure_keys, (edge_idx << 32) + earliest_departure)
    return np.where(
        departure_keys[ride_idx] >> 32 == edge_idx, arrivals[ride_idx], _UNREACHABLE
    )


def _count_set_bits(words: np.ndarray) -> np.ndarray:
    if hasattr(np, "bitwise_count"):
        return np.bitwise_count(words)
    return np.unpackbits(words.view(np.uint8), axis=1)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
    """Flatten lists of structs, returning each record's parent list index and the records."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    records = pa.RecordBatch.from_struct_array(lists.flatten())
    return np.repeat(np.arange(len(lists)), lengths), records


def _get_departures_and_arrivals(
    journeys: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return journeys["departure"].to_numpy(), journeys["arrival"].to_numpy()


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
