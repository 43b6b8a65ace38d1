"""Brute-force reference implementations used to validate the Spark jobs."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from tests.support import select

CHANGE_SECS = 120


class TripSegment(NamedTuple):
    start: str
    end: str
    departure: int
    arrival: int
    trip_id: str
    route_id: str


def load_segments_by_date(data_dir: str) -> dict[date, list[TripSegment]]:
    segments_by_date = defaultdict(list)
    for service_date, *fields in select(
        data_dir,
        """SELECT service_date, from_station, to_station, departure_secs, arrival_secs, trip_id,
                  route_id
           FROM rides JOIN running USING (service_id) WHERE arrival_secs >= departure_secs""",
    ):
        segments_by_date[service_date].append(TripSegment(*fields))
    return segments_by_date


def earliest_arrivals_by_leg_count(
    segments: list[TripSegment],
    origin: str,
    start_secs: int,
    walk_times: dict[tuple[str, str], int] | None = None,
) -> list[dict[str, int]]:
    """Return the earliest arrival per station using at most 1, 2, ... legs, until convergence."""
    earliest, history = {origin: start_secs - CHANGE_SECS}, []
    while True:
        candidates = [
            (segment.end, segment.arrival)
            for segment in segments
            if segment.departure >= earliest.get(segment.start, math.inf) + CHANGE_SECS
        ]
        for (src, dst), secs in (walk_times or {}).items():
            if src in earliest:
                candidates.append((dst, earliest[src] + CHANGE_SECS + secs))
        updated = dict(earliest)
        for station, arrival in candidates:
            updated[station] = min(arrival, updated.get(station, math.inf))
        if updated == earliest:
            return history
        history.append(earliest := updated)


def bfs_hop_counts(edges: Iterable[tuple], source) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def groups(nodes: Iterable, edges: Iterable[tuple], directed: bool = False) -> dict:
    """Map each node to its connected component (strongly connected if ``directed``)."""
    edges = list(edges)
    edges += [] if directed else [(dst, src) for src, dst in edges]
    reachable = {node: bfs_hop_counts(edges, node) for node in nodes}
    return {
        node: {other for other in reachable[node] if node in reachable[other]}
        for node in reachable
    }


def betweenness(nodes: list, edges: list[tuple]) -> dict:
    hops = {node: bfs_hop_counts(edges, node) for node in nodes}
    n_paths = {}
    for start in nodes:
        for end, distance in hops[start].items():
            predecessors = (
                src
                for src, dst in edges
                if dst == end and hops[start].get(src) == distance - 1
            )
            n_paths[start, end] = sum(n_paths[start, src] for src in predecessors) or 1
    return {
        node: sum(
            n_paths[start, node] * n_paths[node, end] / total
            for (start, end), total in n_paths.items()
            if node not in (start, end)
            and hops[start].get(node, math.inf) + hops[node].get(end, math.inf)
            == hops[start][end]
        )
        / ((len(nodes) - 1) * (len(nodes) - 2))
        for node in nodes
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def haversine_distance_m(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def search_key(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    diacritics = {
        ord(char): None for char in decomposed if unicodedata.category(char) == "Mn"
    }
    return decomposed.translate(diacritics).strip().lower()


def clock(secs: int) -> str:
    return f"{secs // 3600:02d}:{secs // 60 % 60:02d}:{secs % 60:02d}"
