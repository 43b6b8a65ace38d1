"""Test headway bands against exhaustive segmentation, and retiming against single-route shifts."""

from bisect import bisect_left
from collections import defaultdict
from datetime import date
from itertools import combinations, pairwise
from random import Random
from statistics import median

import numpy as np
import pytest

from tests.brute_force import clock
from tests.support import assert_same_rows, rows, select
from waystation import read_feed
from waystation.operators.bands import headway_bands
from waystation.tasks.segmentation import find_segment_boundaries

WEDNESDAY = date(2025, 3, 12)


def total_absolute_deviation(gaps):
    median_gap = median(gaps)
    return int(sum(abs(gap - median_gap) for gap in gaps))


def segmentation_sort_key(gaps, boundaries, band_cost):
    cost = sum(
        total_absolute_deviation(gaps[a:b]) + band_cost for a, b in pairwise(boundaries)
    )
    return cost, len(boundaries), boundaries


def find_best_boundaries(gaps, band_cost=1800):
    best = {len(gaps): (0, 1, [len(gaps)])}
    for a in reversed(range(len(gaps))):
        best[a] = min(
            (
                cost + total_absolute_deviation(gaps[a:b]) + band_cost,
                n_boundaries + 1,
                [a, *boundaries],
            )
            for b, (cost, n_boundaries, boundaries) in best.items()
        )
    return best[0][2]


@pytest.mark.parametrize("band_cost", [0, 2, 5, 10**12])
def test_segmentation_matches_exhaustive_search_including_ties(band_cost):
    rng = Random(band_cost)
    for _ in range(200):
        gaps = rng.choices([1, 2, 3, 6, 9], k=rng.randint(1, 8))
        cuts = (
            inner
            for n in range(len(gaps))
            for inner in combinations(range(1, len(gaps)), n)
        )
        *_, best = min(
            segmentation_sort_key(gaps, [0, *inner, len(gaps)], band_cost)
            for inner in cuts
        )
        assert (
            find_segment_boundaries(np.array(gaps), band_cost)
            == best
            == find_best_boundaries(gaps, band_cost)
        )


def test_segmentation_scales_to_one_second_headways():
    gaps = np.repeat([1, 3, 1], [30_000, 5_000, 20_000])
    assert find_segment_boundaries(gaps, 1800) == [0, 30_000, 35_000, 55_000]


def test_headway_bands_match_reference_on_edge_case_network(spark, odd_dir):
    query = """SELECT service_date, route_number, direction_id, list_sort(list(DISTINCT start_secs))
              FROM trip_starts JOIN running USING (service_id) GROUP BY ALL"""
    expected = []
    for *group_key, times in select(odd_dir, query):
        gaps = [later - earlier for earlier, later in pairwise(times)]
        for band_no, (a, b) in enumerate(pairwise(find_best_boundaries(gaps)), 1):
            time_range = (clock(times[a]), clock(times[b]))
            headway_mins = sum(gaps[a:b]) / (b - a) / 60
            expected.append(
                (
                    *group_key,
                    band_no,
                    *time_range,
                    b - a,
                    headway_mins,
                    total_absolute_deviation(gaps[a:b]),
                )
            )
    assert_same_rows(headway_bands(read_feed(spark, odd_dir)), expected)


class ReferenceTimetable:
    """Brute-force reference for transfer waits, from (route, station, arrival, departure) rows."""

    def __init__(self, calls):
        self.arrivals = defaultdict(list)
        self.departures = defaultdict(list)
        self.stations = defaultdict(set)
        for route, station, arrival, departure in calls:
            self.stations[route].add(station)
            self.arrivals[station] += [(arrival, route)] * (arrival is not None)
            self.departures[station] += [(departure, route)] * (departure is not None)

    def waits(self, shifts, stations):
        for station in stations:
            departures = sorted(
                (secs + 60 * shifts[r], r) for secs, r in self.departures[station]
            )
            for secs, route in self.arrivals[station]:
                secs += 60 * shifts[route]
                idx = bisect_left(departures, (secs + 120,))
                while idx < len(departures) and departures[idx][1] == route:
                    idx += 1
                yield route, (
                    min(departures[idx][0] - secs, 3600)
                    if idx < len(departures)
                    else 3600
                )

    def slack(self, shifts):
        def total_wait(route, shift):
            waits = self.waits(shifts | {route: shift}, self.stations[route])
            return sum(wait for _, wait in waits)

        return sum(
            total_wait(r, shifts[r]) - min(total_wait(r, n) for n in range(-5, 6))
            for r in shifts
        )

    def check(self, retimed, tolerance):
        shifts = {row[0]: row[1] for row in retimed}
        zero_shifts = dict.fromkeys(self.stations, 0)
        expected = {route: [shifts[route], 0, 0, 0] for route in zero_shifts}
        scenario_waits = (
            self.waits(scenario, list(self.arrivals))
            for scenario in (zero_shifts, shifts)
        )
        for (route, before), (_, after) in zip(*scenario_waits):
            expected[route] = np.add(expected[route], [0, 1, before, after]).tolist()
        assert_same_rows(
            retimed, [(route, *metrics) for route, metrics in expected.items()]
        )
        assert sum(row[4] for row in retimed) < sum(row[3] for row in retimed)
        assert max(map(abs, shifts.values())) <= 5
        assert self.slack(shifts) <= tolerance * self.slack(zero_shifts)


def load_reference_timetable(data_dir):
    query = f"""SELECT route_id, station,
                       IF(stop_sequence > min(stop_sequence) OVER trip, arrival_secs, NULL),
                       IF(stop_sequence < max(stop_sequence) OVER trip, departure_secs, NULL)
                FROM calls JOIN running USING (service_id) WHERE service_date = '{WEDNESDAY}'
                WINDOW trip AS (PARTITION BY trip_id)"""
    return ReferenceTimetable(select(data_dir, query))
