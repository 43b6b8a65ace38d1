"""Test the network planning jobs against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from tests.brute_force import bfs_hop_counts
from tests.support import assert_same_rows, select, make_df
from waystation.graph.cuts import component_sizes_after_removal
from waystation.operators.coverage import service_coverage
from waystation.plans import network, service


def component_sizes_without_node(edges, node):
    remaining_arcs = [
        arc for a, b in edges if node not in (a, b) for arc in ((a, b), (b, a))
    ]
    neighbours = {a if b == node else b for a, b in edges if node in (a, b)} - {node}
    sizes = []
    while neighbours:
        component = bfs_hop_counts(remaining_arcs, neighbours.pop())
        neighbours -= component.keys()
        sizes.append(len(component))
    return sizes


def test_critical_stations(spark, odd_dir):
    edges = select(odd_dir, "SELECT DISTINCT from_station, to_station FROM hops")
    expected = []
    for (station,) in select(odd_dir, "SELECT DISTINCT station FROM calls"):
        sizes = component_sizes_without_node(edges, station)
        n_pairs = sum(a * b for a, b in combinations(sizes, 2))
        expected.append(
            (station, len(sizes), sum(sizes) - max(sizes, default=0), n_pairs)
        )
    assert_same_rows(network.critical_stations(spark, odd_dir), expected)


def test_node_removal_in_chains_rings_stars_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(300)] + [
        (400 + n, 400 + (n + 1) % 70) for n in range(70)
    ]
    edges += [(500, n) for n in range(500, 540)] + [
        (n, n + 1) for n in range(501, 530, 3)
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(330)]
    nodes = {node for edge in edges for node in edge}
    expected = [
        (node, size)
        for node in nodes
        for size in component_sizes_without_node(edges, node)
    ]
    assert_same_rows(
        component_sizes_after_removal(make_df(spark, "a int, b int", edges)), expected
    )


def test_vehicle_blocks(spark, odd_dir):
    trips = select(
        odd_dir,
        """SELECT first(departure_secs ORDER BY stop_sequence) AS leaves, trip_id,
                  last(arrival_secs ORDER BY stop_sequence) AS arrives,
                  first(station ORDER BY stop_sequence), last(station ORDER BY stop_sequence),
                  service_date, agency_id, route_type
           FROM calls JOIN running USING (service_id) GROUP BY ALL HAVING leaves < arrives""",
    )
    vehicle_queues, expected = defaultdict(list), []
    for start, trip_id, end, origin, terminus, day, *fleet in sorted(
        trips, key=lambda t: t[:2]
    ):
        block_id, position, layover = trip_id, 0, None
        vehicles = vehicle_queues[(origin, day, *fleet)]
        if vehicles and min(vehicles)[0] + 300 <= start:
            vehicles.remove(assigned_vehicle := min(vehicles))
            layover, block_id, position = (
                start - assigned_vehicle[0],
                *assigned_vehicle[2:],
            )
        vehicle_queues[(terminus, day, *fleet)].append(
            (end, trip_id, block_id, position + 1)
        )
        expected.append((day, trip_id, *fleet, block_id, position + 1, layover))
    assert max(row[-2] for row in expected) > 2
    assert_same_rows(service.vehicle_blocks(spark, odd_dir), expected)


def find_nearby_grid_points(lat, lon):
    """Return the distance in metres to each grid point within 400 m, scanning all longitudes."""
    columns = np.arange(-90_000, 90_000)
    distances = {}
    lon_term = np.sin(np.radians(columns / 500 - lon) / 2) ** 2 * math.cos(
        math.radians(lat)
    )
    for row in range(max(int(lat * 500) - 4, -44_999), min(int(lat * 500) + 5, 45_000)):
        lat_term = math.sin(math.radians(row / 500 - lat) / 2) ** 2
        haversines = lat_term + lon_term * math.cos(math.radians(row / 500))
        for i in np.flatnonzero(haversines <= math.sin(200 / 6_371_000) ** 2):
            distances[row, int(columns[i])] = (
                2 * 6_371_000 * math.asin(math.sqrt(haversines[i]))
            )
    return distances


def test_service_coverage(spark, sample_dir):
    stops = select(
        sample_dir,
        """SELECT stop_lat, stop_lon, station, list((trip_id, route_id, coalesce(n_dates, 0)))
           FROM calls JOIN keyed_stops USING (stop_id, station)
           LEFT JOIN (SELECT service_id, count(*) AS n_dates FROM running GROUP BY ALL)
               USING (service_id)
           WHERE is_positioned GROUP BY ALL""",
    )
    stops_by_grid_point = defaultdict(list)
    expected = []
    for lat, lon, station, trips in stops:
        for point, metres in find_nearby_grid_points(lat, lon).items():
            stops_by_grid_point[point].append((metres, station, trips))
    for point, nearby_stops in stops_by_grid_point.items():
        metres, stations, trips = zip(*nearby_stops)
        _, routes, n_dates = zip(*set().union(*trips))
        expected.append(
            (*point, min(metres), len(set(stations)), len(set(routes)), sum(n_dates))
        )
    assert_same_rows(service.service_coverage_grid(spark, sample_dir), expected)
