"""Test journey option search against brute-force edge relaxation, and check its shuffle volume."""

import math
import random
from collections import defaultdict
from itertools import pairwise, permutations, product

import pyarrow as pa
import pytest

from tests.brute_force import CHANGE_SECS
from tests.support import make_df
from tests.volume import shuffled
from waystation.graph.timed_paths import TimedNetwork

DAY_SECS = 86_400
NO_DEADLINE = 1 << 40
SERVICE_DAYS = {"daily": [-1, 0, 1, 2, 3], "rare": [1, 40], "past": [-9]}


def network(spark, edges, **settings):
    """Build a TimedNetwork from ``(tail, head, service, timing)`` edges.

    ``timing`` lists (departure, arrival) pairs, or is the walk time in seconds if service is None.
    """
    records = [
        {
            "tail": tail,
            "head": head,
            "service_id": service,
            "board": service
            and [
                (arrival << 20) + 2**20 - 1 - departure for departure, arrival in timing
            ],
            "walk_secs": None if service else timing,
        }
        for tail, head, service, timing in edges
    ]
    schema = (
        "tail string, head string, service_id string, board array<long>, walk_secs long"
    )
    calendars = pa.table(
        {"service_id": list(SERVICE_DAYS), "days": list(SERVICE_DAYS.values())}
    )
    edges = spark.createDataFrame(pa.Table.from_pylist(records), schema)
    return TimedNetwork(
        edges, spark.createDataFrame(calendars), CHANGE_SECS, **settings
    )


def make_searches_df(spark, queries):
    schema = (
        "search bigint, origin string, target string, ready bigint, deadline bigint"
    )
    return make_df(spark, schema, [(n, *query) for n, query in enumerate(queries)])


def generate_hub_network(rng, n_hubs):
    """Yield edges for 20 towns, each connected to one hub, with random links among half of them."""
    links = [("hub0", f"hub{n}") for n in range(1, n_hubs)] + [("isle", "islet")]
    for town in range(20):
        stops, hub = [f"{town}/{n}" for n in range(7)], f"hub{town % n_hubs}"
        links += [rng.sample(stops, 2) for _ in range(24)]
        links += [link for stop in stops[:3] for link in ((stop, hub), (hub, stop))]
    for _ in range(40):
        links.append(
            [f"{town}/{rng.randrange(7)}" for town in rng.sample(range(10), 2)]
        )
    for tail, head in links:
        service = rng.choice(["daily"] * 7 + ["rare", "past", None])
        secs, offset = 60 * rng.randrange(40), DAY_SECS * (rng.random() < 0.1)
        starts = sorted(
            rng.sample(range(offset, offset + 80_000, 600), rng.randrange(1, 60))
        )
        yield tail, head, service, (
            [(start, start + secs) for start in starts] if service else secs
        )


def next_ready_time(edges, ready_time):
    arrivals = [ready_time + secs for service, secs in edges if not service] + [
        day * DAY_SECS + arrival
        for service, rides in edges
        for day in SERVICE_DAYS.get(service, [])
        for departure, arrival in rides
        if day * DAY_SECS + departure >= ready_time
    ]
    return min(arrivals, default=math.inf) + CHANGE_SECS


def expected_journey_options(adjacency, origin, target, start_time, deadline):
    """Return the leg count and final ready time of each Pareto-optimal option, earliest first."""
    best_times = {origin: start_time}
    frontier = {origin: start_time}
    options = []
    n_legs = 0
    while frontier:
        previous_frontier = frontier
        frontier = {}
        n_legs = n_legs + 1
        for tail, ready_time in previous_frontier.items():
            for head, edges in adjacency[tail].items():
                if (next_time := next_ready_time(edges, ready_time)) < best_times.get(
                    head, deadline + 1
                ):
                    best_times[head] = frontier[head] = next_time
        options += [(n_legs, best_times[target])] if target in frontier else []
    return options[::-1]


@pytest.mark.parametrize(("n_hubs", "cell_asks"), [(1, 200), (3, 10**9)])
def test_journey_options_in_hub_network(compiling_spark, n_hubs, cell_asks):
    rng = random.Random(n_hubs)
    adjacency = defaultdict(lambda: defaultdict(list))
    edges = list(generate_hub_network(rng, n_hubs))
    for tail, head, *edge_attrs in edges:
        adjacency[tail][head].append(edge_attrs)
    endpoints = [rng.sample(sorted(adjacency), 2) for _ in range(100)]
    endpoints += [
        ("hub0", "13/5"),
        ("7/6", "hub0"),
        ("2/2", "islet"),
        ("nowhere", "hub0"),
    ]
    queries = [
        (
            *pair,
            rng.randrange(-DAY_SECS, 4 * DAY_SECS),
            NO_DEADLINE if n % 9 else 2 * DAY_SECS,
        )
        for n, pair in enumerate(endpoints)
    ]
    timed_network = network(compiling_spark, edges, hub_edges=15, cell_asks=cell_asks)
    results = defaultdict(lambda: defaultdict(list))
    for hop in sorted(
        timed_network.options(make_searches_df(compiling_spark, queries)).collect()
    ):
        results[hop.search][hop.option_no].append(hop)
    assert max(map(len, results.values())) > 2

    for search_id, (origin, target, start_time, deadline) in enumerate(queries):
        options = []
        for hops in results[search_id].values():
            node, ready_time = origin, start_time
            for leg_no, hop in enumerate(hops, 1):
                assert (hop.leg_no, hop.tail) == (
                    leg_no,
                    node,
                ) and hop.clock >= ready_time
                node, ready_time = hop.head, next_ready_time(
                    adjacency[node][hop.head], hop.clock
                )
            assert node == target
            options.append((len(hops), ready_time))
        assert options == expected_journey_options(
            adjacency, origin, target, start_time, deadline
        )


def test_labels_are_shuffled_in_batches(compiling_spark):
    n_searches, width = 500, 60
    layers = [
        ["start"],
        *([f"{layer}/{k}" for k in range(width)] for layer in range(3)),
        ["end"],
    ]
    links = [
        link for tails, heads in pairwise(layers) for link in product(tails, heads)
    ]
    timed_network = network(compiling_spark, [(*link, None, 60) for link in links])
    queries = [
        ("start", "end", start_time, NO_DEADLINE) for start_time in range(n_searches)
    ]
    with shuffled(compiling_spark) as shuffle_metrics:
        hops_df = timed_network.options(make_searches_df(compiling_spark, queries))
    assert sorted(
        map(tuple, hops_df.select("search", "leg_no", "clock").collect())
    ) == [
        (start_time, leg + 1, start_time + leg * (60 + CHANGE_SECS))
        for start_time in range(n_searches)
        for leg in range(4)
    ]
    # Each search expands every node in all three layers.
    assert shuffle_metrics.rows < 3 * width * n_searches / 5


def test_long_rides_across_multiple_pages_with_sparse_search_ids(compiling_spark):
    rng = random.Random(7)
    adjacency = defaultdict(lambda: defaultdict(list))
    edges = []
    stops = [f"stop{n}" for n in range(50)]
    for (tail, head), service in product(permutations(stops, 2), ("daily", "rare")):
        departure = rng.randrange(2 * DAY_SECS)
        edges.append(
            (
                tail,
                head,
                service,
                [(departure, departure + rng.choice([0, 900, 70_000]))],
            )
        )
        adjacency[tail][head].append(edges[-1][2:])
    queries = {
        rng.randrange(-(1 << 50), 1 << 50): (
            *rng.sample(stops, 2),
            start_time,
            NO_DEADLINE,
        )
        for start_time in range(-DAY_SECS, 5 * DAY_SECS, 20_000)
    }
    schema = (
        "search bigint, origin string, target string, ready bigint, deadline bigint"
    )
    searches_df = make_df(
        compiling_spark, schema, [(n, *params) for n, params in queries.items()]
    )
    results = defaultdict(dict)
    for hop in sorted(network(compiling_spark, edges).options(searches_df).collect()):
        ready_time = next_ready_time(adjacency[hop.tail][hop.head], hop.clock)
        results[hop.search][hop.option_no] = hop.leg_no, ready_time
    assert results.keys() == queries.keys()
    for search_id, query in queries.items():
        assert list(results[search_id].values()) == expected_journey_options(
            adjacency, *query
        )
