"""Exact fuzzy join of names within an edit distance of two, without a cross join.

Each name gets signatures (blocking keys) such that any two names within two edits share at least
one. Only pairs with a common signature are compared.

* Short names use deletion signatures: the name with up to two characters deleted. Names that share
  one are near matches, so common prefixes and suffixes do not produce false candidates.
* Long names would have too many of those and use segment signatures instead. Two edits leave one
  of three segments intact, so one side emits its three segments and the other emits every
  substring that could match one.
* When many long names share a segment, their common text is removed, which never increases the
  edit distance. The remainders get new signatures, until they are short or their buckets are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length

from waystation.operators.skew import (
    aggregate_for_skew_join,
    salted_join,
    repartition_for_fanout,
)
from waystation.sources.scratch import materialize

MAX_EDITS = 2
SHORT_NAME_CHARS = 48

# A segment signature is a hot key if more than this many names have it on each side.
_SMALL_BUCKET_NAMES = 8


def fuzzy_join_names(
    left: DataFrame, right: DataFrame, where: str = "true"
) -> DataFrame:
    """Join two single-column DataFrames of distinct names, adding ``edit_distance`` in code points.

    The column names must differ. ``where`` is an additional SQL filter on the pairs.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    return (
        find_candidate_pairs(left, right)
        .filter(where)
        .distinct()
        .selectExpr(
            "*", f"levenshtein({left_col}, {right_col}, {MAX_EDITS}) AS edit_distance"
        )
        .filter("edit_distance >= 0")
    )


def find_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return candidate name pairs, with one row per shared signature."""
    tagged_names = left.selectExpr("*", "true").union(right.selectExpr("*", "false"))
    names = tagged_names.toDF("name", "is_left").selectExpr(
        "*", "0L AS scope", "name AS rest"
    )
    signature_dfs = []
    while True:
        names = materialize(names.distinct().withColumn("n", length("rest")))
        signature_dfs.append(_deletion_signatures(names))
        if (long_names := names.filter(f"n > {SHORT_NAME_CHARS}")).isEmpty():
            break
        segments = materialize(_flag_hot_signatures(_segment_signatures(long_names)))
        signature_dfs.append(
            segments.filter("NOT is_crowded").select("name", "is_left", "signature")
        )
        names = segments.filter("is_crowded").selectExpr(
            "name",
            "is_left",
            "signature AS scope",
            "substring(rest, n_leading + 1, length(rest) - n_leading - n_trailing) AS rest",
        )
    signatures = reduce(DataFrame.union, signature_dfs)
    left_sigs = (
        signatures.filter("is_left").drop("is_left").toDF(*left.columns, "signature")
    )
    right_sigs = (
        signatures.filter("NOT is_left")
        .drop("is_left")
        .toDF(*right.columns, "signature")
    )
    return salted_join(materialize(left_sigs), right_sigs, ["signature"]).drop(
        "signature"
    )


def _deletion_signatures(names: DataFrame) -> DataFrame:
    return (
        repartition_for_fanout(
            names.filter(f"n <= {SHORT_NAME_CHARS + MAX_EDITS}"), "name"
        )
        .selectExpr("*", "explode(sequence(1, n + 1)) AS first_cut")
        .selectExpr("*", "overlay(rest, '', first_cut, 1) AS shorter")
        .selectExpr("*", "explode(sequence(first_cut, greatest(first_cut, n))) AS cut")
        .selectExpr(
            "name",
            "is_left",
            "xxhash64(scope, overlay(shorter, '', cut, 1)) AS signature",
        )
    )


def _segment_signatures(names: DataFrame) -> DataFrame:
    """Return segment signatures for long names, with the text outside the segment as ``rest``."""
    return (
        repartition_for_fanout(names, "name")
        .selectExpr("*", f"IF(is_left, {MAX_EDITS}, 0) AS slack")
        .selectExpr("*", "explode(sequence(n - slack, n + slack)) AS other_n")
        .selectExpr("*", "explode(sequence(0, 2)) AS part")
        .selectExpr("*", "explode(sequence(-slack, slack)) AS shift")
        .selectExpr(
            "*",
            "int(other_n * part DIV 3) + shift AS start",
            "int(other_n * (part + 1) DIV 3) + shift - start AS size",
        )
        .filter("start >= 0 AND start + size <= n")
        .selectExpr(
            "name",
            "is_left",
            "xxhash64(scope, other_n, part, substring(rest, start + 1, size)) AS signature",
            "overlay(rest, '', start + 1, size) AS rest",
        )
    )


def _flag_hot_signatures(segments: DataFrame) -> DataFrame:
    """Keep signatures present on both sides and flag hot keys as ``is_crowded``.

    Also add the common prefix and suffix lengths of each signature's ``rest`` values.
    """

    def common_prefix_length(text_expr: str) -> str:
        min_chars = f"split(min({text_expr}), '')"
        max_chars = f"split(max({text_expr}), '')"
        char_matches = (
            f"zip_with({min_chars}, {max_chars}, (a, b) -> a <=> b AND a != '')"
        )
        return f"int(array_position({char_matches} || array(false), false)) - 1"

    signature_stats = aggregate_for_skew_join(
        segments,
        ["signature"],
        expr("least(count_if(is_left), count_if(NOT is_left)) AS n_fewer"),
        expr("min(length(rest)) AS shortest"),
        expr(f"{common_prefix_length('rest')} AS n_leading"),
        expr(f"{common_prefix_length('reverse(rest)')} AS n_trailing"),
    )
    return segments.join(
        signature_stats.filter("n_fewer > 0"), "signature"
    ).withColumns(
        {
            "is_crowded": col("n_fewer") > _SMALL_BUCKET_NAMES,
            "n_trailing": expr("least(n_trailing, shortest - n_leading)"),
        }
    )
