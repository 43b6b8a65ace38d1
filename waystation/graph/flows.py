"""Minimum cuts between one source and every other node in a unit-capacity graph.

No task loads the whole graph. Each target has its own search, which holds only the edges it has
requested. In each iteration, every search pushes as much flow as its edges allow and requests the
incoming edges of the region where it is blocked. A single join serves all requests. A search ends
once it has explored the target side of its cut, so its size depends on that side and on the path
to the source.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, monotonically_increasing_id

from waystation.graph.paths import shortest_hops_from
from waystation.operators.skew import (
    add_distributed_row_number,
    aggregate_for_skew_join,
    repartition_for_fanout,
)
from waystation.sources.scratch import SeriesMaterializer, materialize
from waystation.tasks.augmenting_paths import SOURCE, max_flow_column

EDGES_PER_PAGE = 32

_UNREACHED = 2**31 - 1


def minimum_cuts(
    source: DataFrame, edges: DataFrame, page_size: int = EDGES_PER_PAGE
) -> DataFrame:
    """Return one row per reachable ``target`` and edge (``tail``, ``head``) of its minimum cut.

    ``source`` has one node, and ``edges`` has no duplicates or self-loops. By Menger's theorem the
    cut's ``n_edges`` is also the maximum number of edge-disjoint paths. Ties are broken by the
    fewest nodes on the target side, reported as ``pocket_size``.

    A node's incoming edges are fetched ``page_size`` at a time, nearest to the source first, so a
    search that passes through a second hub does not load all of that hub's edges.
    """
    edges = edges.toDF("tail", "head")
    endpoints = edges.selectExpr("stack(2, tail, 0, head, 1) AS (node, n_edges)")
    node_ids = materialize(
        aggregate_for_skew_join(endpoints, ["node"], expr("sum(n_edges) AS n_edges"))
        .join(
            source.toDF("node").selectExpr("node", f"{SOURCE}L AS number"),
            "node",
            "left",
        )
        .withColumn("number", coalesce("number", monotonically_increasing_id()))
    )
    edges = materialize(
        _remap_columns(edges, node_ids.select("node", "number"), "tail", "head")
    )
    reached = shortest_hops_from(
        node_ids.filter(f"number = {SOURCE}").select("number"), edges
    )
    nodes = materialize(
        node_ids.join(reached.toDF("number", "hops"), "number", "left").selectExpr(
            "number",
            "n_edges",
            # Negative hops tell a search that there are no edges to request.
            f"nvl(hops, IF(n_edges = 0, -1, {_UNREACHED})) AS hops",
        )
    )
    pages = materialize(_pages(edges, nodes, page_size))
    targets = nodes.filter(f"hops BETWEEN 1 AND {_UNREACHED - 1}").selectExpr(
        "number AS target"
    )
    cuts = _search(targets, pages, page_size).selectExpr(
        "target", "size(cut) AS n_edges", "pocket_size", "inline(cut)"
    )
    cuts = _remap_columns(
        cuts, node_ids.select("number", "node"), "target", "tail", "head"
    )
    return cuts.select("target", "n_edges", "tail", "head", "pocket_size")


def _remap_columns(df: DataFrame, mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in ``columns`` using a two-column lookup table."""
    for column in columns:
        df = df.join(mapping.toDF(column, "partner"), column).drop(column)
        df = df.withColumnRenamed("partner", column)
    return df


def _pages(edges: DataFrame, nodes: DataFrame, page_size: int) -> DataFrame:
    """Pack the edges of each ``head`` and ``page`` into the flat ``known`` array searches use."""
    tails = nodes.selectExpr("number AS tail", "hops")
    heads = nodes.filter("hops != 0").selectExpr("number AS head", "n_edges")
    nearest_first = [expr("hops < 0"), col("hops"), col("tail")]
    return (
        add_distributed_row_number(
            edges.join(tails, "tail").join(heads, "head"), ["head"], nearest_first
        )
        .groupBy("head", expr(f"(position - 1) DIV {page_size} AS page"))
        .agg(expr("flatten(collect_list(array(tail, head, hops, n_edges))) AS known"))
    )


def _search(targets: DataFrame, pages: DataFrame, page_size: int) -> DataFrame:
    """Return each ``target`` with its ``cut`` and ``pocket_size``.

    The pages are shuffled once and cached, and a finished search is not written again, so each
    iteration shuffles only the active searches.
    """
    join_keys = ["head", "page"]
    pages = (
        repartition_for_fanout(pages, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def advance(searches: DataFrame) -> DataFrame:
        fetched = (
            searches.selectExpr("target", "inline(wanted)")
            .join(pages, join_keys)
            .drop(*join_keys)
        )
        combined = searches.select("target", "held").unionByName(
            fetched, allowMissingColumns=True
        )
        return (
            repartition_for_fanout(combined, "target")
            .groupBy("target")
            .agg(
                expr("max(held) AS held"), expr("flatten(collect_list(known)) AS known")
            )
            .withColumn(
                "outcome", max_flow_column("target", "held", "known", page_size)
            )
            .select("target", "outcome.*")
        )

    initial_state = targets.selectExpr(
        "target",
        "binary(NULL) AS held",
        "array(struct(target AS head, 0L AS page)) AS wanted",
    )
    try:
        with closing(SeriesMaterializer(advance(initial_state))) as iterations:
            while not (active := iterations.last.filter("held IS NOT NULL")).isEmpty():
                iterations.add(advance(active))
            return materialize(
                iterations.all().filter("held IS NULL").drop("wanted", "held")
            )
    finally:
        pages.unpersist()
