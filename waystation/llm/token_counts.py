"""Exact token totals, length quantiles and truncated totals from a single length histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit

from waystation.sources.scratch import materialize

CONTEXT_LIMITS = tuple(2**power for power in range(7, 21))

_LENGTHS_PER_RANGE = 4096


def length_histogram(docs: DataFrame, n_tokens: Column) -> DataFrame:
    """Count documents (``n_docs``) by ``n_tokens``, an expression for their encoded length.

    Null lengths count as 0, and rows are not deduplicated. Histograms of several tables can be
    unioned. A corpus of T tokens has at most 1 + sqrt(2T) distinct lengths.
    """
    length = coalesce(n_tokens, lit(0)).cast("long")
    return (
        docs.select(length.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(expr("count(*) n_docs"))
    )


def length_profile(
    histogram: DataFrame, limits: Sequence[int] = CONTEXT_LIMITS
) -> DataFrame:
    """Compute truncation statistics at context lengths of 0, ``limits`` and every observed length.

    ``n_docs`` counts documents of exactly ``n_tokens`` tokens, and ``n_longer`` those truncated.
    ``tokens_kept`` is the total after truncation, and ``tokens_cut`` the rest of ``total_tokens``.
    ``share_whole`` is the fraction of ``total_docs`` that fit. ``percentiles`` lists the
    nearest-rank percentiles (1 to 100) at this length, so tied percentiles share one row.

    For a limit between two rows, each additional token adds the lower row's ``n_longer`` to its
    ``tokens_kept``. Null and empty texts have length 0, and there is no maximum length. For empty
    input, all counts are 0 and ``share_whole`` is null.
    """
    requested_lengths = histogram.sparkSession.range(1).select(
        explode(lit([0, *limits])).alias("n_tokens"), lit(0).alias("n_docs")
    )
    lengths = materialize(
        histogram.select("n_tokens", "n_docs")
        .union(requested_lengths)
        .groupBy("n_tokens")
        .agg(expr("sum(n_docs) AS n_docs"), expr("sum(n_docs * n_tokens) AS volume"))
        .withColumn("range", expr(f"n_tokens DIV {_LENGTHS_PER_RANGE}"))
    )
    # Compute suffix sums at two levels: within each length range, and across the range totals.
    higher_ranges_window = Window.orderBy(desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals = lengths.groupBy("range").agg(
        expr("sum(n_docs) n_docs"), expr("sum(volume) volume")
    )
    range_offsets = range_totals.select(
        "range",
        _sum_over_window("n_docs", higher_ranges_window).alias("docs_beyond"),
        _sum_over_window("volume", higher_ranges_window).alias("volume_beyond"),
        _sum_over_window("n_docs", Window.partitionBy()).alias("total_docs"),
        _sum_over_window("volume", Window.partitionBy()).alias("total_tokens"),
    )
    longer_docs_window = higher_ranges_window.partitionBy("range").orderBy(
        desc("n_tokens")
    )
    suffix_sums = lengths.join(range_offsets, "range").withColumns(
        {
            "n_longer": col("docs_beyond")
            + _sum_over_window("n_docs", longer_docs_window),
            "volume_longer": col("volume_beyond")
            + _sum_over_window("volume", longer_docs_window),
        }
    )
    return suffix_sums.selectExpr(
        "n_tokens",
        "n_docs",
        "n_longer",
        "total_tokens - volume_longer + n_tokens * n_longer AS tokens_kept",
        "volume_longer - n_tokens * n_longer AS tokens_cut",
        "try_divide(total_docs - n_longer, total_docs) AS share_whole",
        """filter(sequence(1, 100), p -> p * total_docs > 100 * (total_docs - n_longer - n_docs)
                                     AND p * total_docs <= 100 * (total_docs - n_longer))
           AS percentiles""",
        "total_docs",
        "total_tokens",
    )


def _sum_over_window(col_name: str, window: Window) -> Column:
    return coalesce(F.sum(col_name).over(window), lit(0))
