"""Test merging a line's stop patterns into a master stop list."""

import random

import pytest

from tests.brute_force import groups
from tests.support import assert_same_rows, select
from waystation import read_feed
from waystation.operators.master_lists import build_master_stop_lists

# Each line's stop patterns (one letter per station) and its expected master stop list.
LINE_CASES = {
    "short turns": (["cde", "abc", "bcd"], "abcde"),
    "skipped stops": (["ad", "ad", "acd", "abd", "bc"], "abcd"),
    "branches": (["abcxyz", "abcxyz", "abcpq"], "abcxyzpq"),
    "detour": (["abxyef", "abxyef", "abpqef"], "abxypqef"),
    "loop": (["abca", "bc"], "abc"),
    "contradiction": (["abcd", "abcd", "acbd"], "abcd"),
    "busy shuttle": (["abcdef", *["ef"] * 6], "abcdef"),
    "contradiction before a shuttle": (["abcdef", "acbdef", *["ef"] * 6], "abcdef"),
}


def generate_stop_patterns(seed):
    rng, patterns = random.Random(seed), []
    for _ in range(rng.randint(2, 6)):
        stations = sorted(rng.sample("abcdefghijkl", rng.randint(2, 7)))
        if rng.random() < 0.4:
            start = rng.randrange(len(stations))
            stations[start : start + 3] = reversed(stations[start : start + 3])
        patterns += ["".join(stations)] * rng.randint(1, 5)
    return patterns


RANDOM_LINE_CASES = {str(seed): generate_stop_patterns(seed) for seed in range(40)}


def test_every_served_station_is_listed_once(spark, odd_dir):
    expected = select(
        odd_dir,
        """SELECT route_number, direction_id, station, count(DISTINCT trip_id),
                  count(DISTINCT trip_id) / max(n_all)
           FROM calls
           JOIN (SELECT route_number, direction_id, count(DISTINCT trip_id) AS n_all
                 FROM calls GROUP BY ALL) USING (route_number, direction_id)
           GROUP BY route_number, direction_id, station""",
    )
    assert_same_rows(
        build_master_stop_lists(read_feed(spark, odd_dir)).drop("position"), expected
    )
