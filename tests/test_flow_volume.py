"""Test that min-cut iterations shuffle numeric IDs, so name shuffle cost is independent of depth."""

from random import Random

from tests.support import assert_same_rows, rows, make_df
from tests.volume import shuffled
from waystation.graph.flows import minimum_cuts


def test_node_names_are_not_shuffled_every_iteration(spark):
    rng = Random(0)
    names = [rng.randbytes(20_000).hex() for _ in range(9)]
    edges = list(zip(names, names[1:]))
    graph = make_df(spark, "node string", [names[:1]]), make_df(
        spark, "a string, b string", edges
    )
    with shuffled(spark) as shuffle_metrics:
        actual = rows(minimum_cuts(*graph))
    assert_same_rows(actual, [(dst, 1, src, dst, 1) for src, dst in edges])
    assert shuffle_metrics.bytes < 20 * sum(map(len, names))
