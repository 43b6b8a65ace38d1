"""Test that approximate results are within tolerance of the exact values."""

from collections import defaultdict

import pytest

from tests.support import rows, select
from waystation.operators.sketches import estimate_station_traffic
from waystation.plans import network, service


def assert_close(actual, expected):
    actual, expected = (
        {key: counts for key, *counts in table} for table in (actual, expected)
    )
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key] == pytest.approx(counts, rel=0.05, abs=2), key


def test_one_change_reach(spark, odd_dir):
    reach = defaultdict(set)
    for src, dst in select(
        odd_dir, "FROM reach UNION SELECT station, station FROM calls"
    ):
        reach[src].add(dst)
    actual = rows(network.approx_one_change_reach(spark, odd_dir))
    assert {(name, n) for name, n, _ in actual} == {
        (src, len(neighbors)) for src, neighbors in reach.items()
    }
    assert_close(
        [(name, estimate) for name, _, estimate in actual],
        [
            (src, len(set().union(*(reach[dst] for dst in neighbors))))
            for src, neighbors in reach.items()
        ],
    )


def test_headway_quantiles(spark, sample_dir):
    headways = defaultdict(list)
    for mode, hour, headway in select(
        sample_dir,
        """SELECT "mode", departure_hour, departure_secs - lag(departure_secs) OVER (
                      PARTITION BY route_id, station, direction_id, service_id
                      ORDER BY departure_secs) AS gap
           FROM calls QUALIFY gap > 0""",
    ):
        headways[mode, hour].append(headway)
    for mode, hour, n_headways, *quantiles in rows(
        service.approx_headway_quantiles(spark, sample_dir)
    ):
        sorted_headways = sorted(headways.pop((mode, hour)))
        assert n_headways == len(sorted_headways)
        for probability, secs in zip((0.5, 0.9, 0.99), quantiles):
            ranks = (
                rank
                for rank, headway in enumerate(sorted_headways, 1)
                if headway == secs
            )
            assert (
                min(abs(rank - probability * n_headways) for rank in ranks)
                <= 0.005 * n_headways + 1
            )
    assert not headways
