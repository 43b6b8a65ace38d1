"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last returns the ``documents`` schema
and drops any extra columns. Nulls in columns other than ``doc_id`` and ``text`` pass through,
texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from waystation.llm.decontamination import mark_contamination
from waystation.llm.near_dedup import drop_near_duplicates
from waystation.llm.piece_model import load_piece_model
from waystation.llm.quality_classifier import fit_quality_model, score_quality
from waystation.llm.sentence_pieces import encode
from waystation.llm.substring_dedup import remove_repeated_passages
from waystation.llm.tables import DOCUMENT_COLUMNS, read_table, read_training_labels
from waystation.sources.scratch import RollingMaterializer


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out null or blank texts and documents rejected by the quality classifier.

    Identical texts get the same prediction.
    """
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return score_quality(docs, model).filter("predicted = 1").select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and deduplicate identical rows.

    Rows with a null id or text are retained.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a lower ``doc_id``, dropping documents left blank.

    Rows with a null id or a null or blank text pass through unchanged. Duplicate rows get the
    same result.
    """
    has_removed_spans = size("removed_spans") > 0
    n_chars = when(has_removed_spans, length("kept_text")).otherwise(col("n_chars"))
    return (
        remove_repeated_passages(docs)
        .filter(~has_removed_spans | col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumns({"text": col("kept_text"), "n_chars": n_chars})
        .select(DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and blank texts are retained."""
    marked_df = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return marked_df.filter("NOT contaminated").select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids with a round-trip check. Null or empty texts have no tokens."""
    encoded_df = encode(docs, load_piece_model())
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trips"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    materializer = RollingMaterializer()
    for _, stage in STAGES:
        docs = materializer(stage(spark, docs, sf_dir))
    return docs
