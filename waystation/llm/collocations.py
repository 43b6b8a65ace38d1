"""Collocation mining: find phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from waystation.llm.frequent_phrases import find_frequent_phrases
from waystation.operators.skew import aggregate_for_skew_join, salted_join
from waystation.sources.scratch import materialize

_PHRASE_KEYS = ["lang", "phrase"]
_HEATS = 1024


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    top_n: int = 2000,
    covered_percent: int = 100,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the ``top_n`` phrases of 2 to ``max_words`` words per ``lang``, with a 1-based ``rank``.

    Texts are ASCII-lowercased, split into clauses at ``.,;:!?`` and line breaks, and tokenised on
    spaces and tabs. A ``phrase`` never crosses a clause boundary. It is a candidate if its count
    ``a``, including overlapping occurrences, is at least ``min_count``. Each two-way split gives a
    left and a right part with counts ``l`` and ``r``, and a ``score`` of 1000 * a * n / (l * r),
    where ``n`` is the language's total word count. The score is rounded down and exact at any size.
    The lowest-scoring split is used, or the first of them on a tie. A candidate is dropped if a
    longer one that contains it has at least ``covered_percent`` percent of its count. Rank ties are
    broken by descending count, then by byte order.

    Counts are exact and come from `find_frequent_phrases`. A null language is treated as ``und``,
    and a null or empty text has no words. Long texts are processed in chunks, and duplicate rows
    are counted each time. Other columns are ignored, and empty input gives empty output.
    """
    counts = find_frequent_phrases(docs, min_count, max_words, broadcast_bytes)
    scored = score_phrases(counts, covered_percent)

    def select_top_n(df: DataFrame, *partition_cols) -> DataFrame:
        window = Window.partitionBy("lang", *partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= top_n
        )

    # Take the top N per hash bucket first, so a language's final task ranks only those rows.
    ranked = select_top_n(select_top_n(scored, pmod(xxhash64("phrase"), lit(_HEATS))))
    return ranked.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score candidate phrases from their counts and drop those subsumed by a longer phrase.

    See `mine_collocations` for the scoring and filtering rules.
    """
    word_counts = counts.filter("contains(phrase, ' ') IS NOT TRUE")
    candidates = counts.filter("contains(phrase, ' ')").selectExpr(
        *_PHRASE_KEYS, "count AS a", "size(split(phrase, ' ')) AS n_words"
    )
    parts = candidates.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "* EXCEPT (n_words)",
        """stack(2, true, substring_index(phrase, ' ', cut),
                    false, substring_index(phrase, ' ', cut - n_words)) AS (is_left, part)""",
    )
    part_counts = materialize(
        salted_join(parts, counts.withColumnRenamed("phrase", "part"), ["lang", "part"])
    )
    # Checking one-word extensions is enough: any subsumed phrase is also subsumed by one of them.
    subsumed = part_counts.filter(
        f"100 * {_cast_to_decimal('a')} >= {covered_percent} * {_cast_to_decimal('count')}"
    )
    score_sql = f"1000 * {_cast_to_decimal('a')} * n DIV ({_cast_to_decimal('l')} * r)"
    return (
        part_counts.groupBy(*_PHRASE_KEYS, "a", "cut")
        .agg(
            expr("max(IF(is_left, count, 0)) AS l"),
            expr("max(IF(is_left, 0, count)) AS r"),
        )
        .join(
            materialize(
                aggregate_for_skew_join(word_counts, ["lang"], expr("sum(count) AS n"))
            ),
            "lang",
        )
        .groupBy(*_PHRASE_KEYS, "a", "n")
        .agg(expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest"))
        .join(
            subsumed.selectExpr("lang", "part AS phrase").distinct(),
            _PHRASE_KEYS,
            "left_anti",
        )
        .select(*_PHRASE_KEYS, "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS DECIMAL(38, 0))"
