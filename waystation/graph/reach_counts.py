"""Count the nodes each timetable node can reach within a time limit, without enumerating pairs.

All nodes near a hub can reach each other, so the number of pairs is quadratic in the hub's size.
Journeys are therefore split at their first transfer at a hub:

* Onward journeys from each hub are computed once and shared by all origins.
* Neighbouring origins are grouped into a *cell*. Each cell receives the lines its origins might
  reach in time without passing a hub, and computes their journeys up to the hubs.
* *Tiles* of origins are joined to tiles of targets that share a hub, and the reachable targets are
  counted with bitsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from waystation.graph.iteration import iterate_until_converged
from waystation.operators.boards import serves_from, with_first_ride
from waystation.operators.bundles import CLOCK_BITS, arrival_of, departure_of
from waystation.operators.skew import aggregate_for_skew_join, repartition_for_fanout
from waystation.sources.scratch import RollingMaterializer, materialize
from waystation.tasks.reach import count_tiles, search_cell

NODES_PER_TILE = 16_384

_COUNTS_SCHEMA = "node long, counts array<long>"
_HUB_PATHS_SCHEMA = "ways array<struct<hub: long, departure: int, arrival: int>>"


def count_reachable_nodes(
    boards: DataFrame,
    limits: Sequence[int],
    end_secs: int,
    change_secs: int,
    hub_edges: int,
) -> DataFrame:
    """Return the ``counts`` of other nodes each ``node`` reaches within each limit, in seconds.

    ``boards`` is materialized, links a numeric ``node`` to ``next``, and lists rides departing
    before ``end_secs`` separately from later ones. A journey must depart before ``end_secs``. A
    node with more than ``hub_edges`` links is a hub, which affects only the execution plan.
    """
    links = materialize(
        boards.groupBy("node", "next").agg(expr("min(fastest) AS fastest"))
    )
    nodes = materialize(
        links.selectExpr("stack(2, node, 1, next, 0) AS (node, n_edges)")
        .groupBy("node")
        .agg(expr("sum(n_edges) AS n_edges"))
        .selectExpr("*", f"n_edges > {hub_edges} AS is_hub")
    )
    hubs = nodes.filter("is_hub")
    non_hubs = nodes.filter("NOT is_hub")
    hub_journeys = _from_hubs(boards, hubs, max(limits), end_secs, change_secs)
    targets = materialize(
        hub_journeys.groupBy("node").agg(
            expr("collect_list(struct(hub, departure, arrival)) AS ways")
        )
    )
    lines = boards.join(non_hubs, "node", "left_semi").groupBy("node")
    lines = lines.agg(expr("collect_list(struct(next, board)) AS lines"))
    regions = _build_cell_regions(
        links.join(non_hubs, "node", "left_semi"), nodes, max(limits), change_secs
    )
    enriched_nodes = (
        nodes.drop("n_edges").join(lines, "node", "left").join(targets, "node", "left")
    )
    origins = materialize(
        repartition_for_fanout(regions.join(enriched_nodes, "node"), "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell: search_cell(cell, limits, end_secs, change_secs, CLOCK_BITS),
            f"{_COUNTS_SCHEMA}, {_HUB_PATHS_SCHEMA}",
        )
    )
    counts_sql = ", ".join(f"count_if(secs <= {limit})" for limit in limits)
    hub_counts = (
        hub_journeys.filter(f"departure < {end_secs} AND node != hub")
        .groupBy("hub", "node")
        .agg(expr("min(arrival - departure) AS secs"))
        .groupBy("hub")
        .agg(expr(f"array({counts_sql})"))
    )
    counts = origins.drop("ways").union(hub_counts)
    if not targets.isEmpty():
        count_targets = partial(count_tiles, limits=limits, change_secs=change_secs)
        tile_pairs = _join_tiles_on_hub(origins.filter("size(ways) > 0"), targets)
        counts = counts.union(tile_pairs.mapInArrow(count_targets, _COUNTS_SCHEMA))
    sums_sql = ", ".join(f"sum(counts[{i}])" for i in range(len(limits)))
    return counts.groupBy("node").agg(expr(f"array({sums_sql}) AS counts"))


def _from_hubs(
    boards: DataFrame, hubs: DataFrame, max_secs: int, end_secs: int, change_secs: int
) -> DataFrame:
    """Find the Pareto-optimal journeys from each ``hub`` to each ``node``, one ride per step."""
    first_rides = (
        boards.join(hubs, "node", "left_semi")
        .selectExpr("node AS hub", "next AS node", "explode(board) AS ride")
        .selectExpr(
            "hub",
            "node",
            f"int({departure_of('ride')}) AS departure",
            f"int({arrival_of('ride')}) AS arrival",
            "true AS is_new",
        )
    )
    checkpoint = RollingMaterializer()
    journeys = checkpoint(_unbeaten(first_rides, end_secs))
    boards = (
        repartition_for_fanout(boards, "node").sortWithinPartitions("node").persist()
    )
    try:
        while not (frontier := journeys.filter("is_new")).isEmpty():
            extended = (
                frontier.selectExpr("*", f"arrival + {change_secs} AS ready")
                .filter(
                    f"node != hub OR departure BETWEEN {end_secs - max_secs} AND {end_secs - 1}"
                )
                .join(boards.hint("merge"), "node")
                .filter(
                    f"ready + fastest <= departure + {max_secs} AND {serves_from('ready')}"
                )
                .transform(with_first_ride, "ready")
                .groupBy("hub", "next", "departure")
                .agg(expr(f"int(min({arrival_of('ride')})) AS arrival"))
                .filter(f"arrival <= departure + {max_secs}")
                .withColumn("is_new", lit(True))
            )
            existing = journeys.withColumn("is_new", lit(False))
            journeys = checkpoint(_unbeaten(existing.union(extended), end_secs))
    finally:
        boards.unpersist()
    return journeys


def _unbeaten(journeys: DataFrame, end_secs: int) -> DataFrame:
    """Drop journeys dominated on departure and arrival. On a tie, keep the existing journey."""
    window_sql = f"""PARTITION BY hub, node, departure < {end_secs}
                 ORDER BY departure DESC, arrival, is_new
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    flagged = journeys.selectExpr(
        "*", f"min(arrival) OVER ({window_sql}) <= arrival AS is_beaten"
    )
    return flagged.filter("is_beaten IS NOT TRUE").drop("is_beaten")


def _build_cell_regions(
    links: DataFrame, nodes: DataFrame, max_secs: int, change_secs: int
) -> DataFrame:
    """Return every ``node`` reachable from each ``cell``, assuming fastest rides and no waiting.

    An origin's cell is found by moving twice to the highest-degree non-hub neighbour.
    """
    neighbours = links.select("node", "next").union(links.select("node", "node"))
    centres = materialize(
        neighbours.join(
            nodes.filter("NOT is_hub").toDF("next", "n_edges", "is_hub"), "next"
        )
        .groupBy("node")
        .agg(expr("max(struct(n_edges, next)).next AS centre"))
    )
    origins = centres.join(centres.toDF("centre", "cell"), "centre").drop("centre")
    arcs = links.selectExpr("node", "next", f"fastest + {change_secs} AS cost")
    arcs = materialize(arcs.union(nodes.selectExpr("node", "node", "NULL")))

    def step(reached: DataFrame) -> DataFrame:
        candidates = reached.join(arcs, "node").filter(
            f"cost IS NULL OR is_new AND ready + cost <= {max_secs + change_secs}"
        )
        earliest_sql = "min(ready + nvl(cost, 0))"
        return aggregate_for_skew_join(
            candidates,
            ["cell", "next"],
            expr(f"{earliest_sql} AS ready"),
            expr("bool_or(is_origin AND cost IS NULL) AS is_origin"),
            expr(
                f"NOT {earliest_sql} <=> min(ready) FILTER (WHERE cost IS NULL) AS is_new"
            ),
        ).withColumnRenamed("next", "node")

    initial_state = origins.selectExpr(
        "*", "0L AS ready", "true AS is_origin", "true AS is_new"
    )
    return iterate_until_converged(initial_state, step).drop("ready")


def _join_tiles_on_hub(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one row per pair of ``origins`` and ``targets`` tiles that share a hub."""
    origin_tiles = _build_tiles(origins).toDF("start", "origins")
    target_tiles = _build_tiles(targets).toDF("end", "targets")
    hubs_sql = "explode(array_distinct(flatten({}.ways).hub)) AS hub".format
    pairs = origin_tiles.selectExpr("start", hubs_sql("origins")).join(
        target_tiles.selectExpr("end", hubs_sql("targets")), "hub"
    )
    pairs = pairs.select("start", "end").distinct()
    # Avoid a broadcast join: tiles are few, but expand to many times their stored size.
    joined = pairs.join(origin_tiles.hint("merge"), "start").join(
        target_tiles.hint("merge"), "end"
    )
    return repartition_for_fanout(joined, "start", "end").select("origins", "targets")


def _build_tiles(nodes: DataFrame) -> DataFrame:
    """Pack the ``ways`` of about `NODES_PER_TILE` nodes per row, grouped by their lowest hub ID."""
    nodes = nodes.selectExpr("node", "ways", "array_min(ways.hub) AS hub")
    tile_counts = aggregate_for_skew_join(
        nodes, ["hub"], expr(f"ceil(count(*) / {NODES_PER_TILE}) AS n_tiles")
    )
    return materialize(
        nodes.join(tile_counts, "hub")
        .groupBy(expr("struct(hub, pmod(xxhash64(node), n_tiles) AS part) AS tile"))
        .agg(expr("collect_list(struct(node, ways)) AS nodes"))
    )
