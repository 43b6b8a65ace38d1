"""Test zones against sequential Louvain, and bottlenecks against an exhaustive min-cut search."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.brute_force import bfs_hop_counts
from tests.support import rows, select, make_df
from waystation.graph.communities import detect_communities
from waystation.tasks.augmenting_paths import SOURCE, compute_max_flow


def sequential_louvain(arcs, rng):
    """Return the modularity reached by sequential Louvain, given weights keyed by ordered pair."""
    total_weight = sum(arcs.values())
    neighbours = defaultdict(dict)
    degrees = Counter()
    for (a, b), weight in arcs.items():
        neighbours[a][b] = weight
        degrees[a] += weight
    zones = {node: node for node in degrees}
    volumes = Counter(degrees)
    order = rng.sample(sorted(degrees), len(degrees))
    changed = True
    while changed:
        changed = False
        for node in order:
            volumes[zones[node]] -= degrees[node]
            zone_weights = Counter({zones[node]: 0})
            for neighbour in neighbours[node].keys() - {node}:
                zone_weights[zones[neighbour]] += neighbours[node][neighbour]
            best = max(
                zone_weights,
                key=lambda zone: zone_weights[zone] * total_weight
                - degrees[node] * volumes[zone],
            )
            changed, zones[node] = changed or best != zones[node], best
            volumes[best] += degrees[node]
    merged = Counter()
    for (a, b), weight in arcs.items():
        merged[zones[a], zones[b]] += weight
    if len(+volumes) < len(degrees):
        return sequential_louvain(merged, rng)
    return sum(
        merged[zone, zone] / total_weight - (volumes[zone] / total_weight) ** 2
        for zone in volumes
    )


def test_detects_planted_communities_around_hub(spark):
    rng = Random(0)
    pairs = combinations(range(120), 2)
    edges = [
        (a, b, 3)
        for a, b in pairs
        if rng.random() < (0.7 if a // 12 == b // 12 else 0.005)
    ]
    edges += [(node, 999, 1) for node in range(120)]
    communities = defaultdict(set)
    for node, label in rows(
        detect_communities(make_df(spark, "a int, b int, weight int", edges))
    ):
        communities[label] |= {node} - {999}
    expected = [list(range(start, start + 12)) for start in range(0, 120, 12)]
    assert (
        sorted(sorted(members) for members in communities.values() if members)
        == expected
    )


def get_incoming_edges(edges, sink_side):
    return sorted((a, b) for a, b in edges if a not in sink_side and b in sink_side)


def find_sink_side_by_max_flow(edges, source, target):
    """Run max flow on the full graph and return the nodes with a residual path to the target."""
    reverse_edges = [(b, a) for a, b in edges]
    while source in (hops := bfs_hop_counts(reverse_edges, target)):
        node = source
        while node != target:
            next_node = next(
                b
                for b, a in reverse_edges
                if a == node and hops.get(b) == hops[node] - 1
            )
            reverse_edges[reverse_edges.index((next_node, node))] = node, next_node
            node = next_node
    return set(hops)


def run_paged_search(edges, target, page_edges):
    """Run max flow with on-demand paging; return the cut, sink-side size and loaded edge count."""
    hops = bfs_hop_counts(edges, SOURCE)
    predecessors = defaultdict(list)
    loaded_edges = []
    for a, b in sorted(edges, key=lambda edge: hops.get(edge[0], 99)):
        predecessors[b].append(a)
    requested_pages = [(target, 0)]
    while requested_pages:
        for head, page in requested_pages:
            for tail in predecessors[head][page * page_edges :][:page_edges]:
                distance = hops.get(tail, 99 if predecessors[tail] else -1)
                loaded_edges.append((tail, head, distance, len(predecessors[head])))
        requested_pages, cut, sink_side_size = compute_max_flow(
            target, loaded_edges, page_edges
        )
    return sorted(cut), sink_side_size, len(loaded_edges)


def test_max_flow_matches_exhaustive_min_cut():
    rng, nodes = Random(0), [SOURCE, *range(7)]
    subsets = [
        set(subset) for size in range(1, 8) for subset in combinations(nodes[1:], size)
    ]
    for _ in range(150):
        density = rng.choice([0.15, 0.3, 0.5])
        edges = [
            (a, b) for a in nodes for b in nodes if a != b and rng.random() < density
        ]
        for target in bfs_hop_counts(edges, SOURCE).keys() - {SOURCE}:
            candidates = (subset for subset in subsets if target in subset)
            sink_side = min(
                candidates, key=lambda subset: len(get_incoming_edges(edges, subset))
            )
            assert find_sink_side_by_max_flow(edges, SOURCE, target) == sink_side
            assert run_paged_search(edges, target, 2)[:2] == (
                get_incoming_edges(edges, sink_side),
                len(sink_side),
            )


def test_search_through_second_hub_loads_few_edges():
    spokes = [edge for spoke in range(1, 5000) for edge in ((0, spoke), (spoke, 0))]
    cut, sink_side_size, n_loaded = run_paged_search(
        [(SOURCE, 0), *spokes], 7, page_edges=32
    )
    assert (cut, sink_side_size) == ([(0, 7)], 1) and n_loaded < 50
