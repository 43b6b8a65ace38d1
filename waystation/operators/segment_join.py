"""Spatial self-join that finds crossing line segments using an adaptive grid.

The grid starts as a single cell. Cells with too many candidate pairs are subdivided, and each
segment is assigned only to the subcells it intersects. A very long segment therefore occupies a
few large cells, with small ones only in dense areas. Each task receives bounded lists of a cell's
segments and pre-aggregates their crossings before the shuffle.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, expr, struct

from waystation.operators.skew import aggregate_for_skew_join, repartition_for_fanout
from waystation.sources.scratch import Materializer, materialize, workspace
from waystation.tasks.segment_tests import tally_crossings

# Candidates per segment above which a cell is split. Bounding box checks prune most of them.
TESTS_PER_SEGMENT = 8192

_SEGMENTS_PER_LIST = 16_384

# The root cell extends this many degrees from the origin in each direction.
_GRID_HALF_EXTENT = 256
_SPLITS_PER_AXIS = 16
_MIN_CELL_SIZE = 1e-6
# Buffer segments by this tolerance so that rounding cannot drop a crossing on a cell boundary.
_MARGIN = 1e-10

_CELL_KEY = ["level", "column", "row"]
_SEGMENT_COLUMNS = ["segment", "clan", "x1", "y1", "x2", "y2", "owners"]


def find_segment_crossings(
    segments: DataFrame, tests_per_segment: int = TESTS_PER_SEGMENT
) -> DataFrame:
    """Return segment pairs ``a`` < ``b`` that intersect at one point ``x``, ``y`` interior to both.

    ``segments`` has a unique numeric ``segment`` id, a numeric group id ``clan``, and endpoints
    ``x1``, ``y1`` and ``x2``, ``y2`` in degrees, with ``x1 <= x2``. Segments in the same group are
    never paired, so a group radiating from a hub adds no candidates even though no grid can
    separate its segments.
    """
    return count_crossings_by_owner(
        _with_segment_as_owner(segments), tests_per_segment
    ).select("x", "y", "a", "b")


def count_crossings_by_owner(
    segments: DataFrame, tests_per_segment: int = TESTS_PER_SEGMENT
) -> DataFrame:
    """Count crossings (see `find_segment_crossings`) by ``owners``, a short array on each segment.

    Returns ``n_crossings`` and the westernmost crossing ``x``, ``y`` per owner pair ``a`` < ``b``.
    """
    owner_type = segments.schema["owners"].dataType.elementType.simpleString()
    output_schema = f"a {owner_type}, b {owner_type}, n long, x double, y double"
    with workspace(segments.sparkSession) as materializer:
        return materialize(
            _build_candidate_blocks(segments, tests_per_segment, materializer)
            .mapInArrow(partial(tally_crossings, margin=_MARGIN), output_schema)
            .groupBy("a", "b")
            .agg(expr("sum(n) AS n_crossings"), expr("min(struct(x, y)) AS spot"))
            .select("a", "b", "n_crossings", "spot.*")
        )


def candidate_pairs(
    segments: DataFrame, tests_per_segment: int, materializer: Materializer
) -> DataFrame:
    """Return candidate segment pairs ``a`` and ``b``, once for each leaf cell they share."""
    return (
        _build_candidate_blocks(
            _with_segment_as_owner(segments), tests_per_segment, materializer
        )
        .selectExpr("explode(ones) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .filter("one.is_main OR one.clan < other.clan")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )


def _with_segment_as_owner(segments: DataFrame) -> DataFrame:
    return segments.withColumn("owners", array("segment"))


def _build_candidate_blocks(
    segments: DataFrame, tests_per_segment: int, materializer: Materializer
) -> DataFrame:
    """Pair each list of a cell's segments (``ones``) with each list outside its largest group."""
    cell_segments = _assign_leaf_cells(segments, tests_per_segment, materializer)

    def collect_segment_lists(
        df: DataFrame, count_column: str, alias: str
    ) -> DataFrame:
        salt = f"pmod(xxhash64(segment), ceil({count_column} / {_SEGMENTS_PER_LIST})) AS share_of_{alias}"
        segment_list = collect_list(struct(*_SEGMENT_COLUMNS, "is_main")).alias(alias)
        return df.groupBy(*_CELL_KEY, expr(salt)).agg(segment_list)

    other_lists = collect_segment_lists(
        cell_segments.filter("NOT is_main"), "n_others", "others"
    )
    blocks = collect_segment_lists(cell_segments, "n", "ones").join(
        other_lists.hint("merge"), _CELL_KEY
    )
    return repartition_for_fanout(
        blocks, *_CELL_KEY, "share_of_ones", "share_of_others"
    ).selectExpr(
        f"{2 * _GRID_HALF_EXTENT} / pow({_SPLITS_PER_AXIS}, level) AS side",
        f"column * side - {_GRID_HALF_EXTENT} AS west",
        f"row * side - {_GRID_HALF_EXTENT} AS south",
        "ones",
        "others",
    )


def _assign_leaf_cells(
    segments: DataFrame, tests_per_segment: int, materializer: Materializer
) -> DataFrame:
    """Assign segments to leaf cells, dropping cells that contain only one group.

    ``is_main`` marks the segments in each cell's largest group.
    """
    cell_segments = segments.selectExpr(
        *_SEGMENT_COLUMNS,
        "0 AS level",
        "0L AS column",
        "0L AS row",
        "double('inf') AS allowance",
    )
    leaf_assignments = []
    for level in count():
        cell_size = 2 * _GRID_HALF_EXTENT / _SPLITS_PER_AXIS**level
        cell_segments = materializer(cell_segments)
        group_counts = cell_segments.groupBy(*_CELL_KEY, "allowance", "clan").agg(
            expr("count(*) AS n")
        )
        sibling_window = (
            f"PARTITION BY column DIV {_SPLITS_PER_AXIS}, row DIV {_SPLITS_PER_AXIS}"
        )
        # Overlapping segments share every subcell, so stop when a split adds too many comparisons.
        split_condition = f"""n_tests > {tests_per_segment} * n AND {cell_size > _MIN_CELL_SIZE}
                     AND sum(n_tests) OVER ({sibling_window}) <= allowance"""
        cells = materializer(
            aggregate_for_skew_join(
                group_counts,
                [*_CELL_KEY, "allowance"],
                expr("sum(n) AS n"),
                expr("sum(n) - max(n) AS n_others"),
                expr("double(sum(n)) * (sum(n) - max(n)) AS n_tests"),
                expr("max(struct(n, clan)).clan AS main"),
            )
            .filter("n_tests > 0")
            .selectExpr(
                *_CELL_KEY,
                "n",
                "n_others",
                "n_tests",
                "main",
                f"{split_condition} AS is_cut",
            )
        )
        with_cell_stats = cell_segments.join(cells, _CELL_KEY)
        leaf_assignments.append(
            with_cell_stats.filter("NOT is_cut").selectExpr(
                "*", "clan = main AS is_main"
            )
        )
        if cells.filter("is_cut").isEmpty():
            return reduce(DataFrame.union, leaf_assignments)
        cell_segments = _split_into_subcells(
            with_cell_stats.filter("is_cut"), cell_size / _SPLITS_PER_AXIS
        )


def _split_into_subcells(cell_segments: DataFrame, subcell_size: float) -> DataFrame:
    """Assign each segment to the subcells it intersects within its cell, column by column."""

    def explode_indices(low: str, high: str, parent_index: str) -> str:
        first = f"floor(({low} - {_MARGIN}D + {_GRID_HALF_EXTENT}) / {subcell_size}D)"
        first = f"greatest({first}, {parent_index} * {_SPLITS_PER_AXIS})"
        last = f"floor(({high} + {_MARGIN}D + {_GRID_HALF_EXTENT}) / {subcell_size}D)"
        last = f"least({last}, ({parent_index} + 1) * {_SPLITS_PER_AXIS} - 1)"
        return f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL))"

    def interpolate_y(boundary_x: str, y_if_vertical: str) -> str:
        fraction = f"least(greatest(({boundary_x} - x1) / (x2 - x1), 0), 1)"
        return f"IF(x1 = x2, {y_if_vertical}, y1 + {fraction} * (y2 - y1))"

    left_y = interpolate_y(
        f"new_column * {subcell_size}D - {_GRID_HALF_EXTENT} - {_MARGIN}D", "y1"
    )
    right_y = interpolate_y(
        f"(new_column + 1) * {subcell_size}D - {_GRID_HALF_EXTENT} + {_MARGIN}D", "y2"
    )
    return (
        cell_segments.selectExpr(
            "*", f"{explode_indices('x1', 'x2', 'column')} AS new_column"
        )
        .selectExpr(
            "*",
            f"least({left_y}, {right_y}) AS low",
            f"greatest({left_y}, {right_y}) AS high",
        )
        .selectExpr("*", f"{explode_indices('low', 'high', 'row')} AS new_row")
        .selectExpr(
            *_SEGMENT_COLUMNS, "level + 1", "new_column", "new_row", "2 * n_tests"
        )
        .toDF(*_SEGMENT_COLUMNS, *_CELL_KEY, "allowance")
    )
