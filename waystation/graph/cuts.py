"""Component sizes of an undirected graph after removing each node in turn.

Uses the Tarjan-Vishkin (1985) biconnectivity algorithm, which works with any spanning forest and so
needs no depth-first search. Every stage takes O(log n) iterations, even on a long chain.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, struct

from waystation.graph.chains import find_chain_ends
from waystation.graph.components import connected_components
from waystation.operators.skew import (
    add_distributed_row_number,
    aggregate_for_skew_join,
)
from waystation.sources.scratch import RollingMaterializer, materialize


def component_sizes_after_removal(edges: DataFrame) -> DataFrame:
    """Return the ``size`` of each subcomponent left by removing each ``node`` from its component.

    ``edges`` has two columns. Nodes without an edge to another node are omitted.
    """
    normalized = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) a", "greatest(a, b) b")
    )
    edges = materialize(normalized.distinct())
    tree = materialize(_root_forest(spanning_forest(edges)))
    blocks = connected_components(_find_biconnected_pairs(tree, edges))
    nodes = materialize(
        tree.join(blocks, "node", "left").selectExpr("*", "nvl(label, node) block")
    )
    # Child subtrees in the same biconnected block stay connected. Those in the node's own block
    # also stay connected to its ancestors.
    child_components = (
        aggregate_for_skew_join(nodes, ["parent", "block"], F.sum("size"))
        .toDF("node", "block", "size")
        .filter("node IS NOT NULL")
        .join(nodes, ["node", "block"], "left_anti")
    )
    totals = aggregate_for_skew_join(
        child_components, ["node"], expr("sum(size) AS n_below")
    )
    parent_components = nodes.join(totals, "node", "left").selectExpr(
        "node", "n_nodes - 1 - nvl(n_below, 0)"
    )
    return (
        child_components.select("node", "size")
        .union(parent_components)
        .filter("size > 0")
    )


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return a spanning forest of the edges ``a``, ``b``, which must not contain self-loops.

    Each cluster hooks onto its lowest-ranked neighbour if that neighbour has a lower rank, so no
    cycle can form. The resulting trees are contracted into the clusters of the next iteration.
    """
    cluster_edges = edges.selectExpr("a", "b", "struct(a, b) AS edge")
    checkpoint = RollingMaterializer()
    forest = edges.limit(0)
    for seed in count():
        if cluster_edges.isEmpty():
            return materialize(forest)
        rank_sql = "named_struct('rank', xxhash64({0}, {1}), 'node', {1})".format
        hooks = materialize(
            cluster_edges.selectExpr("stack(2, a, b, b, a) AS (node, next)", "edge")
            .groupBy("node")
            .agg(expr(f"min(struct({rank_sql(seed, 'next')} AS next, edge)) AS hook"))
            .selectExpr(
                "node", f"IF(hook.next < {rank_sql(seed, 'node')}, hook, NULL) AS hook"
            )
        )
        forest = forest.union(hooks.filter("hook IS NOT NULL").select("hook.edge.*"))
        roots = find_chain_ends(hooks.select("node", "hook.next.node")).drop("n_steps")
        cluster_edges = checkpoint(
            cluster_edges.join(roots.toDF("a", "root_a"), "a")
            .join(roots.toDF("b", "root_b"), "b")
            .filter("root_a != root_b")
            .groupBy(expr("root_a AS a"), expr("root_b AS b"))
            .agg(expr("min(edge) AS edge"))
        )


def _root_forest(forest: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``parent``, its subtree ``size`` and its tree's ``n_nodes``.

    A subtree spans positions ``first`` to ``last`` in the Euler tour of its ``tree``.
    """
    arcs = forest.selectExpr("stack(2, a, b, b, a) AS (node, next)")
    trees = connected_components(forest).toDF("node", "tree")
    degrees = aggregate_for_skew_join(arcs, ["node"], expr("count(*) AS degree"))
    numbered_arcs = add_distributed_row_number(arcs, ["node"], [asc("next")])
    numbered_arcs = materialize(numbered_arcs.join(degrees, "node").join(trees, "node"))
    # The tour leaves a node by the edge after the incoming one, and ends at the root's last edge.
    exit_position = (
        "IF(position < degree, position + 1, IF(node = tree, NULL, 1)) AS position"
    )
    incoming = numbered_arcs.selectExpr(
        "struct(next AS tail, node AS head) AS arc", "node", exit_position
    )
    outgoing = numbered_arcs.selectExpr(
        "struct(node AS tail, next AS head) AS onward", "node", "position"
    )
    tour = find_chain_ends(
        incoming.join(outgoing, ["node", "position"], "left").select("arc", "onward")
    )
    reverse_arcs = tour.selectExpr(
        "struct(node.head AS tail, node.tail AS head) node", "n_steps AS first"
    )
    children = (
        tour.join(reverse_arcs, "node")
        .filter("first < n_steps")
        .selectExpr(
            "node.head node",
            "node.tail parent",
            "last.head tree",
            "first",
            "n_steps last",
        )
    )
    sizes = aggregate_for_skew_join(children, ["tree"], expr("count(*) + 1 AS n_nodes"))
    roots = sizes.selectExpr("tree", "NULL", "tree", "-1", "2 * n_nodes - 2")
    return (
        children.union(roots)
        .join(sizes, "tree")
        .withColumns({"first": col("first") + 1, "last": col("last") + 1})
        .selectExpr("*", "(last - first + 1) DIV 2 AS size")
    )


def _find_biconnected_pairs(tree: DataFrame, edges: DataFrame) -> DataFrame:
    """Return node pairs whose parent edges share a cycle, enough to connect each block."""
    interval = struct("first", "last")
    edge_intervals = materialize(
        edges.join(
            tree.select(expr("node a"), "tree", "n_nodes", interval.alias("at_a")), "a"
        ).join(tree.select(expr("node b"), interval.alias("at_b")), "b")
    )
    cross_edges = edge_intervals.filter(
        "at_a.last < at_b.first OR at_b.last < at_a.first"
    ).select("a", "b")
    parents = tree.select(expr("node AS parent"), interval.alias("around"))
    bypassing_parent = (
        _compute_subtree_low_high(tree, edge_intervals)
        .join(parents, "parent")
        .filter("lowest < around.first OR highest > around.last")
    )
    return cross_edges.union(bypassing_parent.select("node", "parent"))


def _compute_subtree_low_high(tree: DataFrame, edge_intervals: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` tour position adjacent to each node's subtree.

    As in a segment tree, a subtree's range splits into at most two aligned spans per power of two.
    """
    levels = "explode(sequence(0, int(ceil(log2(2 * n_nodes))))) AS level"
    min_max_aggs = expr("min(lowest) AS lowest"), expr("max(highest) AS highest")
    both_directions = (
        "stack(2, at_a.first, at_b.first, at_b.first, at_a.first) AS (here, there)"
    )
    reached = (
        edge_intervals.selectExpr("tree", "n_nodes", both_directions)
        .selectExpr("*", levels)
        .selectExpr(
            "*",
            "shiftright(here, level) AS span",
            "there AS lowest",
            "there AS highest",
        )
    )
    spans = aggregate_for_skew_join(reached, ["tree", "level", "span"], *min_max_aggs)
    subtree_spans = (
        tree.selectExpr("*", levels)
        .selectExpr("*", "-shiftright(-first, level) AS low")
        .selectExpr("*", "shiftright(last + 1, level) - 1 AS high")
        .filter("low <= high")
        .selectExpr(
            "node", "parent", "tree", "level", "explode(array(low, high)) AS span"
        )
    )
    return aggregate_for_skew_join(
        subtree_spans.join(spans, ["tree", "level", "span"]),
        ["node", "parent"],
        *min_max_aggs,
    )
