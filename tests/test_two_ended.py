"""Test that bidirectional search finds shortest paths without shuffling a row per visited node."""

from itertools import product
from random import Random
from tests.support import assert_same_rows, rows, make_df
from tests.volume import shuffled
from waystation.graph.paths import shortest_hops_between


def test_neighbours_are_shuffled_as_lists(spark):
    origins = range(30)
    intermediates = range(100, 160)
    targets = range(200, 230)
    pairs = list(product(origins, targets))
    arcs = [*product(origins, intermediates), *product(intermediates, targets)]
    with shuffled(spark) as shuffle_metrics:
        actual = rows(
            shortest_hops_between(
                *(make_df(spark, "a int, b int", data) for data in (pairs, arcs))
            )
        )
    assert_same_rows(actual, [(*pair, 2) for pair in pairs])
    assert shuffle_metrics.rows < len(pairs) * len(intermediates)
