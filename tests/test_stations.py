"""Test fuzzy name joins and spatial joins against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.brute_force import haversine_distance_m, edit_distance, groups, search_key
from tests.support import assert_same_rows, rows, select, make_df
from waystation.operators.spelling import (
    SHORT_NAME_CHARS,
    find_candidate_pairs,
    fuzzy_join_names,
)
from waystation.plans import stations


def expected_complexes(stops):
    """Group ``(stop_id, station, parent, coords)`` rows into complexes; coords may be None."""
    edges = []
    for (a, station_a, parent_a, coords_a), (
        b,
        station_b,
        parent_b,
        coords_b,
    ) in combinations(stops, 2):
        radius_m = 500 if station_a is not None and station_a == station_b else 100
        is_near = (
            coords_a
            and coords_b
            and haversine_distance_m(coords_a, coords_b) <= radius_m
        )
        if is_near or (parent_a and parent_a == parent_b):
            edges.append((a, b))
    components = groups([stop[0] for stop in stops], edges)
    return [
        (stop_id, min(component), len(component))
        for stop_id, component in components.items()
    ]


def test_similar_station_names(spark, odd_dir):
    names = sorted(name for (name,) in select(odd_dir, "SELECT * FROM stations"))
    pairs = [(a, b, edit_distance(a, b)) for a, b in combinations(names, 2)]
    expected = [pair for pair in pairs if pair[2] <= 2]
    assert_same_rows(stations.similar_station_names(spark, odd_dir), expected)


def test_fuzzy_join_finds_all_matches_across_name_lengths(spark):
    rng = Random(5)
    alphabet = "abж𝔞 "
    names = set()
    for length in (
        1,
        4,
        SHORT_NAME_CHARS - 1,
        SHORT_NAME_CHARS + 1,
        SHORT_NAME_CHARS + 3,
        70,
    ):
        base_name = "".join(rng.choices(alphabet, k=length))
        for _ in range(25):
            name = base_name
            for _ in range(rng.randint(0, 2)):
                pos = rng.randint(0, len(name))
                name = (
                    name[:pos]
                    + rng.choice(["", *alphabet])
                    + name[pos + rng.randint(0, 1) :]
                )
            names.add(name)
    candidates = [
        (a, b) for a, b in combinations(names, 2) if abs(len(a) - len(b)) <= 2
    ]
    matches = [
        (a, b, edits) for a, b in candidates if (edits := edit_distance(a, b)) <= 2
    ]
    expected = (
        matches
        + [(b, a, edits) for a, b, edits in matches]
        + [(a, a, 0) for a in names]
    )
    names_df = make_df(spark, "a string", [(name,) for name in names])
    assert_same_rows(fuzzy_join_names(names_df, names_df.toDF("b")), expected)


def test_suggest_station_names(spark, odd_dir):
    names = [name for (name,) in select(odd_dir, "SELECT * FROM stations")]
    texts = select(odd_dir, "SELECT unnest([start_stop, end_stop]) FROM journeys")
    counts = Counter(search_key(text) for (text,) in texts if text is not None)
    expected = []
    for search_term, n_searches in counts.items():
        closest = sorted((edit_distance(search_term, name), name) for name in names)[:3]
        expected += [
            (search_term, rank, name, edits, n_searches)
            for rank, (edits, name) in enumerate(closest, 1)
            if edits <= 2 and search_term not in names
        ]
    assert_same_rows(stations.suggest_station_names(spark, odd_dir), expected)


def test_station_complexes(spark, odd_dir):
    stops = select(
        odd_dir,
        """SELECT stop_id, station, parent_station, IF(is_positioned, [stop_lat, stop_lon], NULL)
           FROM keyed_stops WHERE coalesce(location_type, 0) = 0""",
    )
    assert_same_rows(
        stations.station_complexes(spark, odd_dir), expected_complexes(stops)
    )


@pytest.mark.parametrize("layout", ["{common}{own}", "{own}{common}"])
def test_long_common_prefix_or_suffix_avoids_all_pairs_comparison(
    compiling_spark, layout
):
    spark = compiling_spark
    rng = Random(0)
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    common_text = "regional transport authority park and ride interchange at the old "
    unique_tokens = {"".join(rng.choices(alphabet, k=9)) for _ in range(950)}
    unique_tokens |= {token[:5] + token[6:] for token in sorted(unique_tokens)[:50]}
    names = [
        layout.format(own=token, common=common_text) for token in sorted(unique_tokens)
    ]
    names += [
        name.replace("old", typo)
        for name in names[:5]
        for typo in ("od", "golds", "odd")
    ]
    left_df, right_df = (
        make_df(spark, f"{column} string", [(name,) for name in names])
        for column in "ab"
    )
    assert find_candidate_pairs(left_df, right_df).filter(
        "a < b"
    ).distinct().count() < len(names)

    all_pairs_df = left_df.crossJoin(right_df).filter("a < b")
    expected = rows(
        all_pairs_df.selectExpr("*", "levenshtein(a, b, 2) AS n").filter("n >= 0")
    )
    assert len(expected) > 50
    assert_same_rows(fuzzy_join_names(left_df, right_df, "a < b"), expected)
