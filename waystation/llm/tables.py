"""Readers for the corpus tables, stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waystation.llm.training import held_out

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of ``labels`` as ``label``, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", col(label_col).alias("label"))
