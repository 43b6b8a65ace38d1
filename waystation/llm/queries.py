"""Jobs that run each corpus operator over a full table, as functions of ``(spark, data_dir)``.

Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds a DuckDB reference query that the
tests compare the job's output against.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, sha2, struct

from waystation.llm.collocations import mine_collocations
from waystation.llm.decontamination import mark_contamination
from waystation.llm.exact_dedup import mark_exact_duplicates, without_white_space
from waystation.llm.frames import count_words, normalise_whitespace
from waystation.llm.near_dedup import group_near_duplicates
from waystation.llm.piece_model import load_piece_model
from waystation.llm.quality_classifier import fit_quality_model, score_quality
from waystation.llm.quality_rules import apply_quality_rules
from waystation.llm.sentence_pieces import encode, encoded_length
from waystation.llm.spans import total_length
from waystation.llm.substring_dedup import remove_repeated_passages
from waystation.llm.suffix_array_dedup import remove_repeated_bytes
from waystation.llm.tables import read_table, read_training_labels
from waystation.llm.token_counts import length_histogram, length_profile
from waystation.llm.toxicity import fit_toxicity_model, score_toxicity
from waystation.llm.training import held_out
from waystation.llm.url_filter import apply_url_rules

# The (verdict, host, path) rules applied by `url_verdicts`.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode(read_table(spark, data_dir, "documents"), load_piece_model(model))
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences found in an earlier document and return per-document statistics."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalised_cols = {
        name: normalise_whitespace(col(name)) for name in ("text", "kept_text")
    }
    n_words, n_retained = (count_words(col(name)) for name in normalised_cols)
    return deduplicated.withColumns(normalised_cols).select(
        "doc_id",
        n_words.alias("n_words"),
        (n_words - n_retained).alias("n_removed"),
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings found earlier in the corpus and return per-document statistics."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        expr("bigint(nvl(octet_length(text), 0)) AS n_bytes"),
        total_length(col("removed_spans")).alias("n_removed"),
        expr("bigint(size(removed_spans)) AS n_spans"),
        sha2(coalesce("kept_bytes", lit(b"")), 256).alias("kept_sha256"),
    )


def token_length_profile(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Summarise SentencePiece token counts in total, by percentile and per context length limit."""
    docs = read_table(spark, data_dir, "documents")
    return length_profile(
        length_histogram(docs, encoded_length("text", load_piece_model(model)))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model on the training split and return document scores and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    scored = score_toxicity(docs, model).withColumn("held_out", held_out())
    return scored.select(
        "doc_id", "held_out", "score", "predicted", "toxic_words", "toxic_spans"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    clustered = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.select("doc_id", "class_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return each page's allow/block verdict and matching rule."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules_array).toDF("verdict", "host", "path")
    annotated = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return annotated.select("page_id", "host", "path", "rule", "verdict")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate removal metrics and filter result."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "bigint(size(removed_lines)) AS n_lines_removed",
        "share_left",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and flag the one to keep."""
    digest = sha2(without_white_space(col("text")), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    annotated = mark_exact_duplicates(docs)
    return annotated.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations per language that occur at least 100 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def plain_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the job's reference SQL query, or None if it has none."""
    sql_path = resources.files(__package__) / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text("utf-8") if sql_path.is_file() else None
