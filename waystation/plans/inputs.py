"""Job helpers for reading non-feed inputs and resolving the output directory."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waystation.sources.scratch import new_scratch_path
from waystation.sources.table_folder import read_table

# Default service date for single-day analyses: a regular Wednesday.
TYPICAL_WEEKDAY = date(2025, 3, 12)


def read_journey_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read riders' journey requests."""
    return read_table(spark, data_dir, "journey_requests")


def read_lookup_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read lookup requests of the given ``kind``."""
    return read_table(spark, data_dir, "lookup_requests").filter(col("kind") == kind)


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new shared scratch path that lasts until the application ends."""
    return output_dir or new_scratch_path(spark, "output")


def hours_to_timedelta(hours: float | None) -> timedelta | None:
    """Convert hours to a timedelta, passing None through."""
    return None if hours is None else timedelta(hours=hours)
