"""Rule-based quality filters in native Spark: text statistics and per-host boilerplate removal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from waystation.llm.frames import (
    expand_struct,
    evaluate_once,
    left_join_lookup,
    split_words,
)
from waystation.operators.skew import aggregate_for_skew_join
from waystation.sources.scratch import materialize, workspace

_SYMBOLS = "[#*$%&|<>]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_REPEAT_NGRAM_SIZE = 3
_LINE_KEY = ["host", "key"]


def add_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add per-document text statistics and the ``base_failed`` flag.

    Words are whitespace-delimited. The statistics are ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by a repeated trigram). A text fails if it
    has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent are repeated.

    Null or empty texts have zero counts and fail. Long texts are not truncated, and the cost is
    dominated by sorting their words. Duplicate rows get the same result. Empty input produces
    empty output.
    """
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def compute_stats(words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOLS)),
            "n_dup_lines": evaluate_once(sort_array(lines), _count_adjacent_duplicates),
            "n_repeat_words": _count_repeat_words(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    fail_condition = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return expand_struct(
        docs, evaluate_once(split_words(text), compute_stats)
    ).withColumn("base_failed", expr(fail_condition))


def remove_frequent_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_docs: int = 10,
    min_retained_ratio: float = 0.5,
) -> DataFrame:
    """Remove boilerplate lines, such as menus and footers, shared by many documents of a host.

    Lines are compared after lowercasing, replacing numbers with a placeholder, and collapsing
    punctuation and whitespace to a single space. A line is removed if it occurs in more than
    ``max_docs`` distinct documents of its host, regardless of host size. Lines without letters or
    digits are always kept. Adds ``removed_lines`` (zero-based line numbers), ``share_left`` (the
    fraction of line characters retained), ``kept_text`` and ``depleted`` (whether that fraction is
    below ``min_retained_ratio``).

    Documents are counted by distinct text, so exact copies and duplicate rows count once and get
    the same result. Remove near duplicates first: they count separately, so with enough of them
    their shared lines are removed from every copy, including the original. Null or empty texts are
    unchanged and not flagged as depleted, and long texts are not truncated. A null host is treated
    as a regular value, and no host or line is shuffled to a single task. Empty input produces empty
    output.
    """
    host = col(host) if isinstance(host, str) else host
    doc_key = struct("doc_id", xxhash64(host, "text").alias("version"))
    with workspace(docs.sparkSession) as store:
        lines = store(_explode_hashed_lines(docs, doc_key, host)).filter(
            "key IS NOT NULL"
        )
        doc_counts = aggregate_for_skew_join(
            lines, _LINE_KEY, count_distinct("doc.version").alias("n_docs")
        )
        frequent_lines = store(doc_counts.filter(col("n_docs") > max_docs))
        removal_stats = materialize(
            lines.join(frequent_lines, _LINE_KEY, "left_semi")
            .distinct()
            .groupBy("doc")
            .agg(
                expr("sort_array(collect_list(number)) AS removed_lines"),
                expr("(max(doc_chars) - sum(n_chars)) / max(doc_chars) AS share_left"),
            )
        )
    annotated = left_join_lookup(docs, removal_stats, doc=doc_key).withColumns(
        {
            "removed_lines": coalesce("removed_lines", array()),
            "share_left": coalesce("share_left", lit(1.0)),
        }
    )
    return annotated.withColumns(
        {
            "kept_text": _drop_lines(col("text"), col("removed_lines")),
            "depleted": col("share_left") < min_retained_ratio,
        }
    )


def apply_quality_rules(docs: DataFrame, host: Column | str = "source") -> DataFrame:
    """Apply the text statistics and boilerplate rules with default thresholds.

    Adds ``kept``, which is true if neither ``base_failed`` nor ``depleted`` is set. Null or empty
    texts fail, and long texts are not truncated. Exact copies on the same host and duplicate rows
    get the same result. Null hosts and ids are treated as regular values. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """
    annotated = remove_frequent_lines(add_text_statistics(docs), host)
    return annotated.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def _explode_hashed_lines(docs: DataFrame, doc_key: Column, host: Column) -> DataFrame:
    """Explode texts into one row per line, with the normalised line's hash as ``key``.

    The key is null if the normalised line is empty. A null text produces a single row.
    """
    numbers_masked = regexp_replace(lower("line"), r"\p{N}+", "0")
    normalised = trim(regexp_replace(numbers_masked, r"[^\p{L}\p{M}0]+", " "))
    return (
        docs.select(
            doc_key.alias("doc"),
            xxhash64(host).alias("host"),
            length(replace("text", lit("\n"))).alias("doc_chars"),
            "text",
        )
        .select("doc", "host", "doc_chars", posexplode_outer(split("text", "\n")))
        .toDF("doc", "host", "doc_chars", "number", "line")
        .withColumn(
            "key",
            evaluate_once(normalised, lambda line: when(line != "", xxhash64(line))),
        )
        .withColumn("n_chars", length("line"))
        .drop("line")
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text. ``line_numbers`` must be sorted and zero-based."""

    def slice_retained_lines(lines: Column) -> Column:
        lower_bounds = array_prepend(line_numbers, -1)
        upper_bounds = array_append(line_numbers, size(lines))
        return flatten(
            zip_with(
                lower_bounds,
                upper_bounds,
                lambda lo, hi: F.slice(lines, lo + 2, hi - lo - 1),
            )
        )

    retained_text = array_join(
        evaluate_once(split(text, "\n"), slice_retained_lines), "\n"
    )
    return when(size(line_numbers) > 0, retained_text).otherwise(text)


def _count_adjacent_duplicates(values: Column) -> Column:
    return size(F.filter(values, lambda value, i: value == get(values, i - 1)))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram.

    Sorting by hash eliminates most trigrams, and the remaining candidates are compared exactly.
    The last two n-grams are incomplete, so they never match another.
    """

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        next_words = (get(words, start + step) for step in range(1, _REPEAT_NGRAM_SIZE))
        return shiftleft(xxhash64(word, *next_words), 32).bitwiseOR(start.cast("long"))

    def extract_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, _REPEAT_NGRAM_SIZE))
        return struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        newly_covered = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_NGRAM_SIZE)),
        )
        return aggregate(newly_covered, lit(0), lambda total, n: total + n)

    candidates = _filter_duplicates_by_key(
        transform(words, pack_hash_and_start), lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, extract_ngram), lambda ngram: ngram["words"]
    )
    return evaluate_once(sort_array(repeated["start"]), count_covered_words)


def _filter_duplicates_by_key(
    values: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by key first."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, i: Column) -> Column:
            return key_fn(value).isin(
                key_fn(get(sorted_values, i - 1)), key_fn(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return evaluate_once(sort_array(values), filter_sorted)
