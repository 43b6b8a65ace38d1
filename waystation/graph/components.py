"""Connected and strongly connected components."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waystation.graph.iteration import (
    STEPS_PER_CHECKPOINT,
    iterate_until_converged,
    add_self_loops,
)
from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import RollingMaterializer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of a two-column edge DataFrame.

    A label is one of the component's nodes. Nodes without an edge to another node are omitted.

    Uses randomised contraction: each node joins the lowest-ranked node within a few hops, the
    clusters become the nodes of a smaller graph, and the process repeats. The graph shrinks by a
    constant factor each time, so even a long chain takes a logarithmic number of iterations.
    """
    edges = edges.toDF("a", "b")
    levels, checkpoint = [], RollingMaterializer()
    while True:
        symmetric_edges = edges.filter("a != b").selectExpr("stack(2, a, b, b, a)")
        arcs = checkpoint(add_self_loops(symmetric_edges))
        if arcs.isEmpty():
            break
        clusters = _assign_random_ranks(
            arcs.filter("stays").select("node"), seed=len(levels)
        )
        for _ in range(STEPS_PER_CHECKPOINT):
            clusters = _propagate_min_label(clusters, arcs)
        levels.append(materialize(clusters.selectExpr("node", "lowest.node AS label")))
        edges = relabel_edges(
            arcs.filter("node < next").select("node", "next"), levels[-1]
        )
    if not levels:
        return arcs.selectExpr("node", "next AS label")
    return reduce(lambda coarse, fine: _compose_labels(fine, coarse), reversed(levels))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label strongly connected components, with the same output format as `connected_components`.

    Nodes linked in both directions are contracted first, which eliminates most of a transit
    network. Each remaining node then finds its lowest-ranked upstream and downstream nodes. If they
    match, that node labels its component. An edge whose endpoints have different upstream or
    downstream labels cannot lie within a component, so it is dropped.
    """
    edges = edges.toDF("a", "b")
    clusters = materialize(
        connected_components(edges.intersect(edges.select("b", "a")))
    )
    edges = relabel_edges(edges, clusters)
    resolved, checkpoint = [], RollingMaterializer()
    while True:
        arcs = checkpoint(add_self_loops(edges.filter("a != b")))
        if arcs.isEmpty():
            break
        min_labels = _propagate_min_bidirectional(arcs, seed=len(resolved))
        resolved.append(
            min_labels.filter("upstream = downstream").selectExpr(
                "node", "upstream AS label"
            )
        )
        unresolved = min_labels.filter("upstream != downstream")
        edges = (
            arcs.join(unresolved, "node")
            .join(
                unresolved.withColumnRenamed("node", "next"),
                ["next", "upstream", "downstream"],
            )
            .selectExpr("node AS a", "next AS b")
        )
    if not resolved:
        return clusters
    scc_labels = materialize(reduce(DataFrame.union, resolved))
    return _compose_labels(clusters, scc_labels).union(
        scc_labels.join(clusters, "node", "left_anti")
    )


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints ``a`` and ``b`` with their labels, leaving unlabelled nodes unchanged."""
    return (
        edges.toDF("a", "b")
        .join(labels.toDF("a", "label_a"), "a", "left")
        .join(labels.toDF("b", "label_b"), "b", "left")
        .selectExpr("nvl(label_a, a) AS a", "nvl(label_b, b) AS b")
    )


def summarise_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node (``name``) and size (``n_nodes``)."""
    members = materialize(
        _compose_labels(nodes.toDF("node").selectExpr("node", "node AS label"), labels)
    )
    component_stats = aggregate_for_skew_join(
        members, ["label"], expr("min(node) AS name"), expr("count(*) AS n_nodes")
    )
    return members.join(component_stats, "label").select("node", "name", "n_nodes")


def _compose_labels(fine: DataFrame, coarse: DataFrame) -> DataFrame:
    """Map each label in ``fine`` through ``coarse``, leaving unmatched labels unchanged."""
    joined = fine.join(coarse.toDF("label", "coarser"), "label", "left")
    return joined.selectExpr("node", "nvl(coarser, label) AS label")


def _assign_random_ranks(nodes: DataFrame, seed: int) -> DataFrame:
    return nodes.selectExpr(
        "*", f"struct(xxhash64({seed}, node) AS rank, node) AS lowest", "true AS is_new"
    )


def _propagate_min_label(
    state: DataFrame, arcs: DataFrame, within: tuple[str, ...] = ()
) -> DataFrame:
    messages = state.join(arcs, ["node", *within]).filter("is_new OR stays")
    return aggregate_for_skew_join(
        messages,
        ["next", *within],
        expr("min(lowest) AS lowest"),
        expr("min(lowest) < min(lowest) FILTER (WHERE stays) AS is_new"),
    ).withColumnRenamed("next", "node")


def _propagate_min_bidirectional(arcs: DataFrame, seed: int) -> DataFrame:
    directed_arcs = arcs.selectExpr(
        "stack(2, true, node, next, false, next, node) AS (forward, node, next)",
        "stays",
    )
    state = _assign_random_ranks(
        directed_arcs.filter("stays").select("node", "forward"), seed
    )
    state = iterate_until_converged(
        state, partial(_propagate_min_label, arcs=directed_arcs, within=("forward",))
    )
    return aggregate_for_skew_join(
        state,
        ["node"],
        expr("max(lowest.node) FILTER (WHERE forward) AS upstream"),
        expr("max(lowest.node) FILTER (WHERE NOT forward) AS downstream"),
    )
