"""Vehicle scheduling: chains one fleet's runs on one day into vehicle blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from waystation.tasks.labels import changes


def chain_duties(runs: pa.Table, layover: int) -> pa.Table:
    """Replace each run's endpoints and times with its ``block_id``, ``position`` and layover."""
    runs = runs.sort_by("trip_id").combine_chunks()
    input_columns = ["origin", "start_secs", "terminus", "end_secs"]
    origin, start, terminus, end = (
        runs[name].to_numpy().astype(np.int64) for name in input_columns
    )
    predecessors = _find_predecessors(
        np.append(terminus, origin), np.append(end + layover, start)
    )
    is_first = predecessors == np.arange(len(runs))
    ancestor = predecessors
    depth = (~is_first).astype(np.int32)
    for _ in range(len(runs).bit_length()):
        if is_first[ancestor].all():
            break
        ancestor, depth = ancestor[ancestor], depth + depth[ancestor]
    layover_secs = pa.array(start - end[predecessors], pa.int32(), mask=is_first)
    return (
        runs.drop_columns(input_columns)
        .append_column("block_id", runs["trip_id"].take(ancestor))
        .append_column("position", pa.array(depth + 1))
        .append_column("layover_secs", layover_secs)
    )


def _find_predecessors(station: np.ndarray, secs: np.ndarray) -> np.ndarray:
    """Return the index of each run's predecessor, or its own index if it has none.

    The inputs list every run's vehicle release event, followed by every run's departure event.
    """
    n_runs = len(secs) // 2
    station_idx = np.unique(station, return_inverse=True)[1]
    events = np.argsort((station_idx << 33) + secs, kind="stable")
    station_idx, is_departure = station_idx[events], events >= n_runs
    is_group_start = changes(station_idx)

    def sum_prior_stations(values: np.ndarray) -> np.ndarray:
        return (np.cumsum(values) - values)[is_group_start][station_idx]

    delta = np.where(is_departure, 1, -1)
    deficit = np.maximum(np.cumsum(delta) - sum_prior_stations(delta), 0)
    needs_new_vehicle = changes(
        np.maximum.accumulate((station_idx << 33) + deficit)
    ) & (deficit > 0)
    reuses_vehicle = is_departure & ~needs_new_vehicle
    release_idx = (
        np.cumsum(reuses_vehicle)
        - 1
        - sum_prior_stations(reuses_vehicle)
        + sum_prior_stations(~is_departure)
    )
    predecessors = np.arange(n_runs)
    predecessors[events[reuses_vehicle] - n_runs] = events[~is_departure][
        release_idx[reuses_vehicle]
    ]
    return predecessors
