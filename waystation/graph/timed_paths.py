"""Batched timetable searches for journeys that are Pareto-optimal in leg count and arrival time.

A search expands forward from its origin one leg per step, and keeps the labels at each node that
are not dominated on legs and time. The labels at its target are its *options*. Legs and time are
unbounded, but a search stays near its two endpoints and avoids scanning a hub's links:

* A label is *deferred* once the search has reached a hub no later and with no more legs.
* A backward search from the target then looks for deferred labels that would still give a new
  option. Only those are expanded, and a hub is expanded only into the cells from which the
  backward search reached it.
* After each new option the backward search restarts, with that option as its bound. All forward
  labels are kept. The search ends when the backward frontier is exhausted without a match.

The backward search passes through a hub only towards other hubs. It skips regions that touch no
second hub, since a search that starts there has already found its best paths out.

No task loads the whole network. Links are partitioned by *cell*, a few dozen neighbouring nodes,
and are not reshuffled. A step shuffles the labels to expand to their cells, and the best candidates
back to their searches. Both are packed many to a row, and links are stored as the arrays that a
task searches. Every search advances in every step, whatever its phase, so one loop drives them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright
from pyspark.sql.pandas.types import from_arrow_schema

from waystation.graph.components import connected_components
from waystation.graph.two_ended import HUB_EDGES
from waystation.operators.bundles import CLOCK_BITS
from waystation.operators.skew import (
    find_hot_keys,
    add_distributed_row_number,
    aggregate_for_skew_join,
    repartition_for_fanout,
)
from waystation.session import defaults
from waystation.sources.scratch import SeriesMaterializer, materialize
from waystation.tasks.crossings import (
    OFFER_TYPES,
    PAGE_BITS,
    PAGE_TYPES,
    cross_pages,
    pack_pages,
)
from waystation.tasks.labels import BLOCK_BITS, CELL_BITS
from waystation.tasks.search_turns import (
    ASK_TYPES,
    QUESTION,
    SEARCH_TYPES,
    STATE,
    take_turns,
)

# A cell with more requests than this in one step is replicated across several tasks.
REQUESTS_PER_CELL = 200_000

# Steps between request counts while requests are below their peak and too few to cause skew.
_QUIET_STEPS = 4

# Spark may coalesce the partitions of a step with at most this many requests.
_SMALL_STEP_MAX_REQUESTS = 20_000

# Rows are large, and small batches let the JVM and Python process them concurrently.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_CELL_KEYS = ["forward", "cell"]
_SEARCH_STATE_COLUMNS = ["search", *QUESTION, "is_stale", "labels"]


class TimedNetwork:
    """A timetable network that is built once and reused for any number of searches.

    Each of the ``lines`` leads from ``tail`` to a different ``head``. It is either a walk of
    ``walk_secs``, or a ``board`` of rides that share a departure day and an arrival day, relative
    to the sorted ``days`` that ``calendars`` lists for its ``service_id``. A leg starts at least
    ``change_secs`` after the previous one. A node with more than ``hub_edges`` links is a hub.
    """

    def __init__(
        self,
        lines: DataFrame,
        calendars: DataFrame,
        change_secs: int,
        hub_edges: int = HUB_EDGES,
        cell_asks: int = REQUESTS_PER_CELL,
    ):
        self._cell_asks = cell_asks
        self._cross = partial(cross_pages, change_secs=change_secs)
        edges = materialize(lines.select("tail", "head").distinct())
        self._nodes = materialize(_assign_node_ids(edges, hub_edges))
        self._passages = None
        if self._nodes.where("node < 0").count() > 1:
            self._passages = materialize(
                _passages(self._numbered(edges, "tail", "head"))
            )
        with defaults(lines.sparkSession, _SMALL_ARROW_BATCH_CONF):
            pages = materialize(
                _pages(self._numbered(lines, "tail", "head"), calendars)
            )
        self._pages = repartition_for_fanout(pages, *_CELL_KEYS).sortWithinPartitions(
            *_CELL_KEYS
        )

    def options(self, searches: DataFrame) -> DataFrame:
        """Return one row per ``search``, ``option_no`` and ``leg_no``, with ``tail`` and ``head``.

        A search departs its ``origin`` at or after ``ready``. It must reach a different ``target``
        by ``deadline``, including the time for one transfer. Option 1 arrives first, and each later
        option is the earliest arrival with fewer legs. A leg is the first connection over its link
        at or after ``clock``. A search with no path or an unknown endpoint returns no rows.
        """
        with self.states(searches, "search", "hops") as states:
            hops = states.selectExpr("search", "inline(hops)")
            for endpoint in ("tail", "head"):
                hops = hops.join(self._nodes.toDF("name", endpoint), endpoint).drop(
                    endpoint
                )
                hops = hops.withColumnRenamed("name", endpoint)
            return materialize(
                hops.selectExpr(
                    "search", "int(option_no)", "int(leg_no)", "tail", "head", "clock"
                )
            )

    @contextmanager
    def states(self, searches: DataFrame, *columns: str) -> Iterator[DataFrame]:
        """Yield a table of each search's state after every step. The table is removed on exit.

        If ``columns`` are given, the others are discarded as soon as the searches have advanced.
        """
        initial_state = self._numbered(searches, "origin", "target").selectExpr(
            "search", *QUESTION, "true AS is_stale", "X'' AS labels"
        )
        # Most steps are small, so Spark's default of 200 shuffle partitions would add high overhead.
        spark = searches.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with defaults(spark, shuffle_conf | _SMALL_ARROW_BATCH_CONF), closing(
            self._run(initial_state)
        ) as batches:
            columns = columns or SEARCH_TYPES
            projected = (
                df.where("search IS NOT NULL").select(*columns) for df in batches
            )
            with closing(SeriesMaterializer(next(projected))) as states:
                for df in projected:
                    states.add(df)
                yield states.all()

    def _run(self, initial_state: DataFrame) -> Iterator[DataFrame]:
        """Yield states in batches of one or more steps, removing each once the next is stored."""
        steps = SeriesMaterializer(_advance_searches(initial_state))
        peak_requests = 0
        self._pages.persist()
        try:
            while True:
                yield steps.all()
                request_counts = _count_requests_per_cell(self._asks(steps.last))
                n_requests, max_per_cell = request_counts.selectExpr(
                    "sum(n_rows)", "max(n_rows)"
                ).first()
                if n_requests is None:
                    return
                is_low_volume = n_requests < min(peak_requests, self._cell_asks)
                step = partial(
                    self._step,
                    is_crowded=max_per_cell > self._cell_asks,
                    n_asks=n_requests,
                )
                with closing(steps) as previous:
                    steps = SeriesMaterializer(step(previous.last))
                for _ in range(_QUIET_STEPS - 1 if is_low_volume else 0):
                    steps.add(step(steps.last))
                peak_requests = max(peak_requests, n_requests)
        finally:
            self._pages.unpersist()
            steps.close()

    def _numbered(self, df: DataFrame, *columns: str) -> DataFrame:
        for column in columns:
            df = df.join(self._nodes.toDF(column, "node"), column).drop(column)
            df = df.withColumnRenamed("node", column)
        return df

    def _asks(self, state: DataFrame) -> DataFrame:
        requests = state.where("n_asks > 0").select(*ASK_TYPES)
        if self._passages is None:
            return requests
        return requests.unionByName(
            requests.where("node < 0").drop("cell").join(self._passages, "node")
        )

    def _step(self, state: DataFrame, is_crowded: bool, n_asks: int) -> DataFrame:
        requests = self._asks(state)
        active = state.where("is_open").select(_SEARCH_STATE_COLUMNS)
        candidates = (
            self._ask_in_shares(requests)
            if is_crowded
            else self._ask(requests, self._pages)
        )
        combined = active.unionByName(candidates, allowMissingColumns=True)
        return _advance_searches(combined, is_small=n_asks <= _SMALL_STEP_MAX_REQUESTS)

    def _ask_in_shares(self, requests: DataFrame) -> DataFrame:
        """Run `_ask`, salting the requests for hot cells and replicating those cells' pages."""
        hot_cells = find_hot_keys(
            _count_requests_per_cell(requests), self._cell_asks
        ).selectExpr(*_CELL_KEYS, f"ceil(n_rows / {self._cell_asks}) AS n_shares")
        salted_requests = requests.join(hot_cells, _CELL_KEYS).selectExpr(
            "*", "pmod(xxhash64(asks), n_shares) AS share"
        )
        replicated_pages = self._pages.join(hot_cells, _CELL_KEYS).selectExpr(
            "*", "explode(sequence(0, n_shares - 1)) AS share"
        )
        unsalted_candidates = self._ask(
            requests.join(hot_cells, _CELL_KEYS, "left_anti"), self._pages
        )
        return unsalted_candidates.union(
            self._ask(salted_requests, replicated_pages, "share")
        )

    def _ask(self, requests: DataFrame, pages: DataFrame, *salt: str) -> DataFrame:
        """Extend the labels in ``requests`` by one leg and return the candidate labels."""
        join_keys = [*_CELL_KEYS, *salt]
        grouped = (
            repartition_for_fanout(requests, *join_keys)
            .groupBy(*join_keys)
            .agg(expr("collect_list(asks) AS asks"))
        )
        return pages.join(grouped.hint("merge"), join_keys).mapInArrow(
            self._cross, OFFER_TYPES
        )


def _count_requests_per_cell(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*_CELL_KEYS).agg(expr("sum(n_asks) AS n_rows"))


def _advance_searches(df: DataFrame, is_small: bool = False) -> DataFrame:
    """Co-locate each search with its candidate labels and select the labels to expand next."""
    block = shiftright("search", BLOCK_BITS)
    partitioned = (
        df.repartition(block) if is_small else repartition_for_fanout(df, block)
    )
    return partitioned.sortWithinPartitions(block).mapInArrow(
        take_turns, from_arrow_schema(STATE)
    )


def _assign_node_ids(edges: DataFrame, hub_edges: int) -> DataFrame:
    """Assign a ``node`` ID per ``name``, consecutive for those sharing a top-degree neighbour."""
    arcs = edges.selectExpr(
        "stack(2, tail, head, true, head, tail, false) (name, other, leaves)"
    )
    degree = expr("greatest(count_if(leaves), count_if(NOT leaves)) AS n_edges")
    degrees = materialize(arcs.groupBy("name").agg(degree))
    neighbours = arcs.select("name", "other").union(degrees.select("name", "name"))
    nodes = (
        neighbours.join(degrees.toDF("other", "n_edges"), "other")
        .groupBy("name")
        .agg(
            expr(f"bool_or(name = other AND n_edges > {hub_edges}) AS is_hub"),
            expr(
                f"max(struct(n_edges, other)) FILTER (WHERE n_edges <= {hub_edges}) AS centre"
            ),
        )
    )
    numbered = add_distributed_row_number(
        nodes, ["is_hub"], [col("centre"), col("name")]
    )
    return numbered.selectExpr("name", "int(IF(is_hub, -position, position)) AS node")


def _passages(edges: DataFrame) -> DataFrame:
    """Return each hub ``node`` with every ``cell`` where a neighbour leads to another hub."""
    regions = connected_components(edges.where("tail > 0 AND head > 0")).toDF(
        "next", "label"
    )
    hub_links = materialize(
        edges.selectExpr("stack(2, tail, head, head, tail) AS (node, next)")
        .where("node < 0")
        .join(regions, "next", "left")
        .selectExpr("node", "next", "nvl(label, next) AS label")
    )
    region_flags = aggregate_for_skew_join(
        hub_links, ["label"], expr("min(node) < max(node) AS has_two_hubs")
    )
    inter_hub_links = hub_links.join(
        region_flags.where("has_two_hubs OR label < 0"), "label"
    )
    return inter_hub_links.selectExpr(
        "node", f"shiftright(next, {CELL_BITS}) AS cell"
    ).distinct()


def _pages(lines: DataFrame, calendars: DataFrame) -> DataFrame:
    """Pack the ``lines`` and ``calendars`` of each cell and direction into rows of bounded size.

    Each of a hub's lines is assigned to the cell of its other endpoint.
    """
    arcs = lines.selectExpr(
        "stack(2, true, tail, head, false, head, tail) AS (forward, node, next)",
        "service_id",
        "board",
        "walk_secs",
    ).selectExpr("*", f"shiftright(IF(node < 0, next, node), {CELL_BITS}) AS cell")
    row_number_sql = (
        "row_number() OVER (PARTITION BY forward, cell ORDER BY node, next)"
    )
    return (
        repartition_for_fanout(arcs, *_CELL_KEYS)
        .selectExpr("*", f"({row_number_sql} - 1) DIV {2**PAGE_BITS} AS page")
        .join(calendars, "service_id", "left")
        .groupBy(*_CELL_KEYS, "page")
        .agg(
            expr(
                "collect_list(struct(node, next, service_id, board, walk_secs)) AS lines"
            ),
            expr(
                "collect_set(nvl2(days, struct(service_id, days), NULL)) AS calendars"
            ),
        )
        .mapInArrow(partial(pack_pages, clock_bits=CLOCK_BITS), PAGE_TYPES)
    )
