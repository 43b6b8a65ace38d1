"""Test the graph jobs against brute-force reference implementations."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, rows, select, make_df
from waystation.graph.components import (
    connected_components,
    summarise_components,
    strongly_connected_components,
)
from waystation.graph.pagerank import pagerank
from waystation.plans import network


@pytest.fixture(scope="module")
def stations(odd_dir):
    return [name for (name,) in select(odd_dir, "SELECT DISTINCT station FROM calls")]


@pytest.fixture(scope="module")
def reach(odd_dir):
    return select(odd_dir, "SELECT * FROM reach")


@pytest.fixture(scope="module")
def links(odd_dir):
    return Counter(select(odd_dir, "SELECT from_station, to_station FROM hops"))


def make_graph_dfs(spark, nodes, edges):
    return make_df(spark, "node int", zip(nodes)), make_df(spark, "a int, b int", edges)


def test_network_islands_match_connected_components(spark, odd_dir, stations, reach):
    components = brute_force.groups(stations, reach)
    expected = [
        (name, min(component), len(component)) for name, component in components.items()
    ]
    assert_same_rows(network.network_islands(spark, odd_dir), expected)


def test_round_trip_groups(spark, odd_dir, stations, reach):
    expected = []
    for name, component in brute_force.groups(stations, reach, directed=True).items():
        inbound_flags = {
            b in component for a, b in reach if (a in component) != (b in component)
        }
        expected.append((name, min(component), len(component), inbound_flags == {True}))
    assert ("pit b", "pit a", 2, True) in expected
    assert_same_rows(network.round_trip_groups(spark, odd_dir), expected)


def test_long_chain_is_single_component(spark):
    nodes_df, edges_df = make_graph_dfs(
        spark, range(402), [(n, n + 1) for n in range(400)]
    )
    expected = [(n, 0, 401) for n in range(401)] + [(401, 401, 1)]
    assert_same_rows(
        summarise_components(nodes_df, connected_components(edges_df)), expected
    )


def test_strongly_connected_components_of_directed_graph(spark):
    rng = Random(3)
    edges = [(rng.randrange(24), rng.randrange(24)) for _ in range(34)]
    components = brute_force.groups(range(24), edges, directed=True)
    assert max(map(len, components.values())) > 2
    nodes_df, edges_df = make_graph_dfs(spark, range(24), edges)
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(
        summarise_components(nodes_df, strongly_connected_components(edges_df)),
        expected,
    )


def test_station_rank(spark, odd_dir, stations, links):
    n = len(stations)
    weights = np.array([[links[a, b] for a in stations] for b in stations], dtype=float)
    weights[:, weights.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * weights / weights.sum(axis=0), np.full(n, 0.15 / n)
    )
    actual = dict(rows(network.station_rank(spark, odd_dir)))
    assert actual == pytest.approx(dict(zip(stations, scores)), rel=2e-7)


def test_pagerank_on_acyclic_graph(spark):
    nodes_df, edges_df = make_graph_dfs(spark, range(3), [(0, 1)])
    actual = dict(rows(pagerank(nodes_df, edges_df.selectExpr("*", "1"))))
    assert actual == pytest.approx({0: 1 / 3.85, 1: 1.85 / 3.85, 2: 1 / 3.85})


def test_betweenness_is_exact_when_every_station_is_a_source(
    spark, odd_dir, stations, links
):
    expected = brute_force.betweenness(stations, list(links))
    actual = dict(rows(network.approx_station_betweenness(spark, odd_dir)))
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)
