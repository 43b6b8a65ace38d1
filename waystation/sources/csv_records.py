"""Read CSV files with multiline quoted values in parallel, with one task per file block.

A task cannot tell whether its block starts inside a quoted value, so quote state is tracked for
both possible initial states. One summary row per block then determines which of them applies.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    from_csv,
    lit,
    regexp_replace,
    struct,
)

from waystation.sources.scratch import materialize

# Only a quote at the start of a field opens a quoted value, so counting quotes is not enough.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PATTERN}\z'
)

# Maps each state column to whether it assumes a quote is initially open.
_INITIAL_QUOTE_STATES = {"if_closed": "false", "if_open": "true"}


def read_records(
    spark: SparkSession, paths: list[str], options: Mapping[str, str]
) -> DataFrame:
    """Read files that share a header into ``file_name``, ``record`` number and ``fields``.

    All fields are strings. Blank lines and columns with an empty or duplicate name are dropped.
    Within a value, the file's own line ending is normalized to a line feed.
    """
    lines = _number_records(_read_lines(spark, paths))
    single_line_records = lines.filter("NOT is_part AND trim(value) != ''").select(
        "file", "record", "value"
    )
    concat_expr = "array_join(sort_array(collect_list(struct(block, line_no, value))).value, '\\n') value"
    multiline_records = (
        lines.filter("is_part").groupBy("file", "record").agg(expr(concat_expr))
    )
    records = single_line_records.union(multiline_records)

    header = next(csv.reader([records.filter("record = 1").first().value]))
    schema = ", ".join(f"field_{index} string" for index in range(len(header)))
    fields = [
        col(f"parsed.field_{index}").alias(name)
        for index, name in enumerate(header)
        if name and sum(name.lower() == other.lower() for other in header) == 1
    ]
    return (
        records.filter("record > 1")
        .withColumn("parsed", from_csv("value", schema, options))
        .select("file.file_name", "record", struct(*fields).alias("fields"))
    )


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Split each file on the first type of line ending it uses, preserving others within values."""
    paths_by_line_ending = (
        spark.read.text(paths, lineSep=",")
        .filter("_metadata.file_block_start = 0")
        .selectExpr(
            "_metadata.file_path AS path",
            "monotonically_increasing_id() AS place",
            r"regexp_substr(value, '\r\n?|\n') AS line_end",
        )
        .groupBy("path")
        .agg(
            expr(
                r"nvl(min_by(line_end, nvl2(line_end, place, NULL)), '\n') AS line_end"
            )
        )
        .groupBy("line_end")
        .agg(collect_list("path"))
        .collect()
    )
    line_dfs = [
        spark.read.text(
            [unquote(path) for path in group_paths], lineSep=line_ending[-1]
        ).select(
            expr("struct(_metadata.file_path, _metadata.file_name) AS file"),
            expr("_metadata.file_block_start AS block"),
            expr("monotonically_increasing_id() AS line_no"),
            (
                regexp_replace("value", r"\r\z", "").alias("value")
                if len(line_ending) > 1
                else "value"
            ),
        )
        for line_ending, group_paths in paths_by_line_ending
    ]
    return reduce(DataFrame.union, line_dfs)


def _number_records(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``record`` number per file and flag multiline records with ``is_part``."""
    ends_in_quote = {
        "if_closed": col("value").rlike(_UNCLOSED_QUOTE_PATTERN),
        "if_open": concat(lit('"'), "value").rlike(_UNCLOSED_QUOTE_PATTERN),
    }
    block_window = "OVER (PARTITION BY file, block ORDER BY line_no)"
    file_window = "OVER (PARTITION BY file ORDER BY block)"
    record_count_template = (
        "count_if(NOT {0}.was_open AND trim(value) != '') {1} AS n_{0}"
    )
    lines = materialize(
        _propagate_quote_state(
            lines.withColumns(ends_in_quote), block_window
        ).selectExpr(
            "*",
            *(
                record_count_template.format(state_col, block_window)
                for state_col in _INITIAL_QUOTE_STATES
            ),
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        *(
            expr(f"max_by({state_col}.is_open, line_no) AS {state_col}")
            for state_col in _INITIAL_QUOTE_STATES
        ),
        *(
            expr(f"max(n_{state_col}) AS n_{state_col}")
            for state_col in _INITIAL_QUOTE_STATES
        ),
    )
    n_records = "IF(starts_open, n_if_open, n_if_closed)"
    block_starts = (
        _propagate_quote_state(blocks, file_window)
        .selectExpr("*", "if_closed.was_open AS starts_open")
        .withColumn("n_before", expr(f"sum({n_records}) {file_window} - {n_records}"))
        .select("file", "block", "starts_open", "n_before")
    )
    return lines.join(block_starts, ["file", "block"]).selectExpr(
        "*",
        f"n_before + {n_records} AS record",
        "IF(starts_open, if_open, if_closed) AS quote",
        "quote.was_open OR quote.is_open AS is_part",
    )


def _propagate_quote_state(df: DataFrame, window: str) -> DataFrame:
    """Propagate both initial quote states over a window, given each row's state transition.

    Each state column then records whether a quote ``was_open`` before the row and ``is_open`` after
    it. A row either preserves the state, toggles it, or resets it regardless of its previous value.
    """
    toggle_expr = f"count_if(if_closed AND NOT if_open) {window} % 2 = 1 AS flipped"
    reset_expr = f"last(IF(if_closed = if_open, if_open != flipped, NULL), true) {window} AS settled"
    states = {}
    for state_col, initial_state in _INITIAL_QUOTE_STATES.items():
        is_open = f"nvl(settled, {initial_state}) != flipped"
        was_open = f"lag({is_open}, 1, {initial_state}) {window}"
        states[state_col] = expr(
            f"struct({was_open} AS was_open, {is_open} AS is_open)"
        )
    with_transitions = df.selectExpr("*", toggle_expr).selectExpr("*", reset_expr)
    return with_transitions.withColumns(states).drop("flipped", "settled")
