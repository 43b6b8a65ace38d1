"""Maximum flow into a target node, computed over an incrementally fetched subgraph."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Node id of the source of all flows.
SOURCE = -1

_INITIAL_PAGES = 24
_EDGE_BYTES = 32


class FlowResult(NamedTuple):
    """The (node, page) edge pages to fetch next (``wanted``) or, if none, the minimum cut."""

    wanted: list[tuple[int, int]]
    cut: list[tuple[int, int]]
    pocket_size: int


def compute_max_flow(
    target: int, edges: Iterable[tuple[int, int, int, int]], page_size: int
) -> FlowResult:
    """Push unit flows from `SOURCE` to the target until the fetched edges have no augmenting path.

    Each edge is a tuple of its tail, its head, the tail's hop count from the source (negative if
    the tail has no incoming edges) and the head's in-degree.

    The search runs backwards from the target, so the last search finds the sink side of the cut:
    the ``pocket_size`` nodes that can still reach the target in the residual graph. If all their
    incoming edges have been fetched, those from outside form the minimum cut nearest to the target.
    Otherwise more pages are requested, starting with the nodes nearest to the source. The number
    requested grows with the size of the search.
    """
    predecessors = defaultdict(list)
    hops = {target: 0}
    in_degree = {}
    for tail, head, hops[tail], in_degree[head] in edges:
        predecessors[head].append(tail)
    outflow = defaultdict(set)
    while SOURCE in (next_hop := _search_residual_graph(target, predecessors, outflow)):
        node = SOURCE
        while node != target:
            if node in outflow[next_hop[node]]:
                outflow[next_hop[node]].remove(node)
            else:
                outflow[node].add(next_hop[node])
            node = next_hop[node]

    incomplete_nodes = (
        node
        for node in next_hop
        if len(predecessors[node]) < in_degree.get(node, hops[node] >= 0)
    )
    pages_to_fetch = []
    for node in sorted(incomplete_nodes, key=hops.get)[
        : _INITIAL_PAGES + len(in_degree) // 2
    ]:
        n_fetched, n_pages = len(predecessors[node]) // page_size, -(
            -in_degree.get(node, 1) // page_size
        )
        pages_to_fetch += [
            (node, page) for page in range(n_fetched, min(2 * n_fetched + 1, n_pages))
        ]
    cut = [
        (tail, head)
        for head in next_hop
        for tail in predecessors[head]
        if tail not in next_hop
    ]
    return FlowResult(pages_to_fetch, [] if pages_to_fetch else cut, len(next_hop))


def _search_residual_graph(
    target: int, predecessors: dict, outflow: dict
) -> dict[int, int]:
    """Run a reverse BFS on the residual graph and return each visited node's next hop."""
    next_hop, queue = {target: target}, [target]
    for node in queue:
        for neighbor in (
            *(t for t in predecessors[node] if node not in outflow[t]),
            *outflow[node],
        ):
            if neighbor not in next_hop:
                next_hop[neighbor] = node
                queue.append(neighbor)
        if SOURCE in next_hop:
            break
    return next_hop


def max_flow_column(
    target_col: str, packed_edges_col: str, new_edges_col: str, page_size: int
) -> Column:
    """Apply `compute_max_flow` to each target, given its newly fetched edges as a flat array.

    If a search needs more pages, its result has all its edges packed in ``held`` for the next call.
    """

    def resume_search(
        target: int, packed_edges: bytes | None, new_edges: np.ndarray
    ) -> tuple:
        edges = new_edges.reshape(-1, 4)
        if packed_edges is not None:
            edges = np.concatenate((_unpacked(packed_edges), edges))
        result = compute_max_flow(target, edges.tolist(), page_size)
        return *result, _packed(edges) if result.wanted else None

    def compute_flows(
        targets: pd.Series, packed_edges: pd.Series, new_edges: pd.Series
    ) -> pd.DataFrame:
        rows = map(resume_search, targets, packed_edges, new_edges)
        return pd.DataFrame(rows, columns=[*FlowResult._fields, "held"])

    schema = """wanted array<struct<head: long, page: long>>,
                cut array<struct<tail: long, head: long>>, pocket_size long, held binary"""
    return pandas_udf(compute_flows, schema)(
        target_col, packed_edges_col, new_edges_col
    )


def _packed(edges: np.ndarray) -> bytes:
    """Compress the edges, byte-shuffling them first because most byte positions are constant."""
    return zlib.compress(edges.astype("<i8").view(np.uint8).T.tobytes())


def _unpacked(packed_edges: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(packed_edges), np.uint8).reshape(
        _EDGE_BYTES, -1
    )
    return byte_planes.T.copy().view("<i8")
