"""Test that graph searches shuffle one row per node per iteration, regardless of payload size."""

import pytest
from tests.support import rows, make_df
from tests.volume import shuffled
from waystation.graph.pagerank import pagerank


def test_pagerank_does_not_shuffle_rows_for_previous_iterations(spark):
    n = 200
    edges = [edge for leaf in range(1, n + 1) for edge in ((0, leaf, 1), (leaf, 0, 1))]
    graph = make_df(spark, "node int", zip(range(n + 1))), make_df(
        spark, "a int, b int, w int", edges
    )
    with shuffled(spark) as shuffle_metrics:
        actual = dict(rows(pagerank(*graph)))
    hub_rank = (1 + 0.85 * n) / (1.85 * (n + 1))
    assert actual == pytest.approx(
        dict.fromkeys(range(1, n + 1), (1 - hub_rank) / n) | {0: hub_rank}
    )
    assert shuffle_metrics.rows < 100 * n
