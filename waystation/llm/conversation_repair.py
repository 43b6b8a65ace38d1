"""Detect faults in chat transcripts and find the minimum-cost edits that make them well formed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    col,
    concat_ws,
    count,
    expr,
    lag,
    lit,
    posexplode_outer,
    right,
    row_number,
    rtrim,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from waystation.llm.derivations import (
    END_TRANSITIONS,
    GOAL,
    ROLE_BY_STATE,
    START,
    EditCosts,
    Way,
    turn_edit_axioms,
    insertion_axioms,
    lightest_derivation,
    summarise_transitions,
)
from waystation.llm.frames import WHITE_SPACE
from waystation.operators.skew import (
    add_distributed_row_number,
    aggregate_for_skew_join,
    salted_join,
)
from waystation.sources.scratch import materialize

_SEGMENT_KEYS = ["conv", "part"]
_TURN_SORT_COLUMNS = ["turn", "role", "text"]
_ROOT_BOUNDARY_SQL = f"struct({START} AS entry, {GOAL} AS exit, 0L AS n_before)"

_TRANSITIONS_SCHEMA = (
    "array<struct<entry: int, exit: int, cost: long, audit: string, n_turns: long>>"
)
_BOUNDARIES_SCHEMA = "array<struct<entry: int, exit: int, n_before: long>>"
_EDITS_SCHEMA = "array<struct<edit: string, cost: long, role: string, n_before: long>>"


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 256
) -> DataFrame:
    """Return one row per edit in the minimum-cost repair of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A repaired conversation is either
    empty or an optional system turn followed by user/assistant pairs. Roles are matched on their
    first letter. An ``edit`` is K (keep), R (reassign to the expected role), D (delete) or I
    (insert an empty turn). Cost ties are broken by the lexicographic order of the edit codes.

    A turn's ``fault`` is the first match among ``blank``, ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (does not end in one of ``.!?``). Blank and duplicate turns are
    always deleted. ``is_illegal`` flags a role that may not follow the previous one, and
    ``n_missing`` counts the turn numbers skipped just before the turn. Edits are ordered by
    ``position`` (the turn's 0-based index in the input) and ``step``. ``new_turn``, ``role`` and
    ``text`` describe the repaired turn.

    The search receives two characters per turn and at most ``segment_turns`` turns at a time. A
    longer conversation is indexed across tasks and summarised per segment, with the same result.

    Null turn numbers sort first, and ties are ordered by role and text. A null text is blank, a
    null role is never valid, and a null id is treated like any other id. A repeated row is a
    duplicate. Texts are compared in full regardless of length. Other columns are ignored, and empty
    input gives empty output.
    """
    if min(costs) < 0 or costs.insert == 0 or segment_turns < 2:
        raise ValueError(
            "no edit may pay, inserting must cost, and a segment needs two turns"
        )
    keyed_turns = turns.select(struct("conv_id").alias("conv"), *_TURN_SORT_COLUMNS)
    turn_counts = aggregate_for_skew_join(
        keyed_turns, ["conv"], expr("count(*) AS n_turns")
    )
    long_convs = materialize(turn_counts.where(col("n_turns") > segment_turns))
    short_conv_turns = _index_short_conversations(
        keyed_turns.join(long_convs, "conv", "left_anti")
    )
    segments = _diagnose_and_segment(short_conv_turns, segment_turns).withColumn(
        "border", expr(_ROOT_BOUNDARY_SQL)
    )
    if not long_convs.isEmpty():
        long_segments = materialize(
            _diagnose_and_segment(
                _index_long_conversations(keyed_turns.join(long_convs, "conv")),
                segment_turns,
            )
        )
        summaries = long_segments.where("offset = 0").select(
            *_SEGMENT_KEYS,
            expr(f"(n_turns - 1) DIV {segment_turns} AS last_part"),
            _apply_rowwise_udf(
                lambda: partial(_summarise_turns, costs=costs),
                _TRANSITIONS_SCHEMA,
                "outline",
            ).alias("ways"),
        )
        segments = segments.unionByName(
            long_segments.join(
                _resolve_segment_boundaries(summaries, segment_turns), _SEGMENT_KEYS
            )
        )
    edits = _apply_rowwise_udf(
        partial(_make_edit_finder, costs), _EDITS_SCHEMA, "outline", "border", "offset"
    )
    return (
        segments.select("*", posexplode_outer(edits).alias("step", "made"))
        .withColumn("is_given", expr("made.edit != 'I'"))
        .selectExpr(
            "conv.conv_id",
            "position",
            "step",
            "made.edit",
            "made.cost",
            *(f"IF(is_given, {name}, NULL) AS {name}" for name in ("turn", "fault")),
            "is_given AND is_illegal AS is_illegal",
            "IF(is_given, n_missing, 0) AS n_missing",
            "IF(made.edit = 'D', NULL, border.n_before + made.n_before) AS new_turn",
            "nvl(made.role, role) AS role",
            "IF(is_given, text, '') AS text",
        )
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Apply the edits from `plan_repairs` and return the repaired turns, renumbered from 0."""
    return edits.where("edit != 'D'").selectExpr(
        "conv_id", "new_turn AS turn", "role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Aggregate `plan_repairs` output into fault counts, ``cost`` and ``audit`` per conversation.

    The audit is the ordered string of edit codes. It is concatenated in chunks first, so the final
    task for a conversation receives only one byte per edit.
    """
    aggregations = {
        "gaps": "sum(n_missing)",
        **{
            fault: f"count_if(fault = '{fault}')"
            for fault in ("blank", "duplicate", "truncated")
        },
        "illegal": "count_if(is_illegal)",
        "cost": "sum(cost)",
    }
    format_audit_sql = (
        "array_join(sort_array(collect_list(struct({0}, {1}))).{1}, '') AS audit".format
    )
    chunk_reports = edits.groupBy("conv_id", expr("position DIV 4096 AS piece")).agg(
        *(expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()),
        expr(format_audit_sql("position, step", "edit")),
    )
    return chunk_reports.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in aggregations),
        expr(format_audit_sql("piece", "audit")),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the ``sha256`` of the ``role:text`` lines per ``conv_id`` in `apply_repairs` output.

    SHA-256 cannot be merged from partial results, so each conversation is streamed through one
    task, which holds only the running digest.
    """
    line = concat_ws(":", "role", "text").cast("binary").alias("line")
    lines = turns.select("conv_id", "turn", line).repartition("conv_id")
    output_schema = turns.select("conv_id", lit("").alias("sha256")).schema

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_record_batch(completed: list) -> pa.RecordBatch:
            records = [
                {"conv_id": key, "sha256": hasher.hexdigest()}
                for key, hasher in completed
            ]
            return pa.RecordBatch.from_pylist(records, to_arrow_schema(output_schema))

        hashers = []
        for batch in batches:
            for conv_id, turn, text in zip(*batch.to_pydict().values()):
                if turn == 0:
                    hashers.append((conv_id, hashlib.sha256(text)))
                else:
                    hashers[-1][1].update(b"\n" + text)
            yield to_record_batch(hashers[:-1])
            hashers = hashers[-1:]
        yield to_record_batch(hashers)

    return lines.sortWithinPartitions("conv_id", "turn").mapInArrow(
        hash_partition, output_schema
    )


def _index_short_conversations(turns: DataFrame) -> DataFrame:
    """Add ``position``, ``n_turns``, ``before`` and ``first`` using window functions.

    ``before`` is the previous turn, and ``first`` the earliest position with the same role and text.
    """
    conv_window = Window.partitionBy("conv")
    ordered_window = conv_window.orderBy(*_TURN_SORT_COLUMNS)
    indexed = turns.select(
        "*",
        (row_number().over(ordered_window) - 1).cast("long").alias("position"),
        lag(struct("turn", "role")).over(ordered_window).alias("before"),
        count("*").over(conv_window).alias("n_turns"),
    )
    duplicate_window = Window.partitionBy("conv", "role", "text")
    return indexed.withColumn("first", F.min("position").over(duplicate_window))


def _index_long_conversations(turns: DataFrame) -> DataFrame:
    """Index turns like `_index_short_conversations`, but in a skew-safe way.

    No single task receives a whole conversation or all the duplicates of a turn.
    """
    indexed = add_distributed_row_number(
        turns, ["conv"], [asc(name) for name in _TURN_SORT_COLUMNS]
    ).selectExpr(
        "* EXCEPT (position)",
        "position - 1 AS position",
        "struct(conv, role, unhex(sha2(text, 256))) AS content",
    )
    previous_turns = indexed.selectExpr(
        "conv", "position + 1 AS position", "struct(turn, role) AS before"
    )
    first_positions = indexed.groupBy("content").agg(F.min("position").alias("first"))
    with_first_position = salted_join(
        indexed.select("conv", "position", "content"), first_positions, ["content"]
    )
    join_keys = ["conv", "position"]
    return indexed.join(
        with_first_position.join(previous_turns, join_keys, "left"), join_keys
    ).drop("content")


def _diagnose_and_segment(indexed: DataFrame, segment_turns: int) -> DataFrame:
    """Flag each turn's faults and add its segment (``part``), its ``offset`` and the ``outline``.

    The outline encodes a segment as the first letters of each turn's role and fault, with ``$``
    after the conversation's last turn.
    """
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    fault_sql = """CASE WHEN nvl(last_mark, '') = '' THEN 'blank'
                    WHEN first < position THEN 'duplicate'
                    WHEN last_mark NOT IN ('.', '!', '?') THEN 'truncated'
               END"""
    is_legal_sql = "left(before.role, 1) || left(role, 1) IN ('su', 'ua', 'au')"
    turn_code_sql = """IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '-')
                 || nvl(left(fault, 1), '-') || IF(position = n_turns - 1, '$', '')"""
    window_sql = """PARTITION BY conv, part ORDER BY position
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"""
    return (
        indexed.withColumn("last_mark", last_char)
        .selectExpr(
            "* EXCEPT (before, first, last_mark)",
            f"{fault_sql} AS fault",
            f"position > 0 AND ({is_legal_sql}) IS NOT TRUE AS is_illegal",
            "greatest(try_subtract(bigint(turn), before.turn) - 1, 0) AS n_missing",
            f"position DIV {segment_turns} AS part",
            f"position % {segment_turns} AS offset",
        )
        .selectExpr(
            "*",
            f"array_join(collect_list({turn_code_sql}) OVER ({window_sql}), '') AS outline",
        )
    )


def _resolve_segment_boundaries(parts: DataFrame, fan_in: int) -> DataFrame:
    """Compute each segment's ``border`` in the optimal repair.

    A border holds the entry state, the exit state and the number of preceding repaired turns.
    Summaries are merged bottom-up, ``fan_in`` at a time, until one group spans the conversation.
    Boundaries are then propagated top-down.
    """
    groups = materialize(
        parts.groupBy(
            "conv",
            *(expr(f"{name} DIV {fan_in} AS {name}") for name in ("part", "last_part")),
        ).agg(expr("sort_array(collect_list(struct(part, ways))).ways AS parts"))
    )
    resolved = groups.where("last_part = 0").withColumn(
        "border", expr(_ROOT_BOUNDARY_SQL)
    )
    if not (unresolved := groups.where("last_part > 0")).isEmpty():
        summaries = unresolved.withColumn(
            "ways",
            _apply_rowwise_udf(
                lambda: _summarise_segments, _TRANSITIONS_SCHEMA, "parts"
            ),
        )
        resolved = resolved.unionByName(
            unresolved.join(
                _resolve_segment_boundaries(summaries, fan_in), _SEGMENT_KEYS
            )
        )
    child_boundaries = posexplode_outer(
        _apply_rowwise_udf(
            lambda: _compute_child_boundaries, _BOUNDARIES_SCHEMA, "parts", "border"
        )
    )
    return resolved.select(*_SEGMENT_KEYS, child_boundaries).selectExpr(
        "conv", f"part * {fan_in} + pos AS part", "col AS border"
    )


def _apply_rowwise_udf(
    func_factory: Callable[[], Callable], result_type: str, *columns: str
) -> Column:
    """Apply a row-wise function as an Arrow UDF, calling ``func_factory`` once per task to build it."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            yield pa.array(
                map(func, *(array.to_pylist() for array in arrays)), arrow_type
            )

    return arrow_udf(process_batches, result_type)(*columns)


def _build_axioms(outline: str, costs: EditCosts) -> list:
    turns = zip(outline[::2], outline[1::2])
    parts = [
        turn_edit_axioms(role, fault in "bd", fault == "t", costs)
        for role, fault in turns
    ]
    return parts + [END_TRANSITIONS] * outline.endswith("$")


def _summarise_turns(outline: str, costs: EditCosts) -> list[Way]:
    return summarise_transitions(_build_axioms(outline, costs), insertion_axioms(costs))


def _summarise_segments(parts: list[list[dict]]) -> list[Way]:
    return summarise_transitions([[Way(**fields) for fields in part] for part in parts])


def _compute_child_boundaries(parts: list[list[dict]], border: dict) -> list[tuple]:
    summaries = [[Way(**fields) for fields in part] for part in parts]
    best_path = lightest_derivation(summaries, border["entry"], border["exit"])
    turn_offsets = accumulate(
        (transition.n_turns for transition in best_path), initial=border["n_before"]
    )
    return [
        (transition.entry, transition.exit, n_before)
        for transition, n_before in zip(best_path, turn_offsets)
    ]


def _make_edit_finder(costs: EditCosts) -> Callable[[str, dict, int], list[tuple]]:
    """Build a function that returns one turn's edits, cached by segment outline and boundary states."""

    @lru_cache(maxsize=1024)
    def compute_edits_by_turn(
        outline: str, entry_state: int, exit_state: int
    ) -> list[list[tuple]]:
        edits = [[] for _ in range(len(outline) // 2)]
        offset = 0
        n_before = 0
        for transition in lightest_derivation(
            _build_axioms(outline, costs),
            entry_state,
            exit_state,
            insertion_axioms(costs),
        ):
            if transition.exit != GOAL:
                role = (
                    ROLE_BY_STATE[transition.exit] if transition.audit in "IR" else None
                )
                edits[min(offset, len(edits) - 1)].append(
                    (transition.audit, transition.cost, role, n_before)
                )
            offset = offset + (transition.audit != "I")
            n_before = n_before + transition.n_turns
        return edits

    return lambda outline, border, offset: compute_edits_by_turn(
        outline, border["entry"], border["exit"]
    )[offset]
