"""Column expressions for arrays of spans: zero-based, half-open ``[start, end)`` ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from waystation.llm.frames import evaluate_once

SPANS_TYPE = "array<struct<start: int, end: int>>"

_MAX_OFFSET = 2**31 - 1


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge adjacent or overlapping ones. Null input returns an empty array."""
    gaps = _find_gaps(
        coalesce(spans, array().cast(SPANS_TYPE)), lit(-1), lit(_MAX_OFFSET)
    )
    return evaluate_once(
        gaps,
        lambda gaps: zip_with(
            F.slice(gaps["end"], 1, size(gaps) - 1),
            F.slice(gaps["start"], 2, size(gaps) - 1),
            _make_span,
        ),
    )


def total_length(spans: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given UTF-8 byte spans from the text and return the rest as a string.

    The result is valid UTF-8 unless a span starts or ends inside a multi-byte character.
    """

    def concat_retained_bytes(data: Column) -> Column:
        segments = transform(
            _find_gaps(spans, lit(0), length(data)),
            lambda gap: data.substr(gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            ),
        )
        return array_join(segments, "")

    return when(
        size(spans) > 0, evaluate_once(text.cast("binary"), concat_retained_bytes)
    ).otherwise(text)


def _find_gaps(spans: Column, start: Column, end: Column) -> Column:
    """Return the non-empty uncovered ranges by pairing each sorted span end with the next start."""
    gap_starts = concat(array(start), sort_array(spans["end"]))
    gap_ends = concat(sort_array(spans["start"]), array(end))
    return F.filter(
        zip_with(gap_starts, gap_ends, _make_span),
        lambda gap: gap["start"] < gap["end"],
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))
