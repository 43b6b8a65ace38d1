"""Jobs that validate, load and track raw feed releases from multiple transit operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystation.operators import changes
from waystation.plans.inputs import resolve_output_root
from waystation.sources import releases, sinks
from waystation.sources.table_folder import read_table


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each release has the four required files and their required columns."""
    return releases.audit_files(read_table(spark, data_dir, "feed_files"))


def feed_record_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records that cannot be loaded, with their source location and rejection reason."""
    output_root = resolve_output_root(spark, output_dir)
    rejected = releases.get_rejected_records(read_table(spark, data_dir, "feed_files"))
    return sinks.publish_table(rejected, output_root)


def load_feed_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all complete releases as typed tables, and return their joined stop times."""
    output_root = resolve_output_root(spark, output_dir)
    return sinks.publish_releases(
        read_table(spark, data_dir, "feed_files"), output_root
    )


def merge_feed_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new releases into the stored table of all operators' current stop times."""
    output_root = resolve_output_root(spark, output_dir)
    return changes.merge_stop_times(
        read_table(spark, data_dir, "feed_files"), output_root
    )


def feed_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that each release added, removed, rerouted, retimed or relabelled."""
    return changes.diff_releases(read_table(spark, data_dir, "feed_files"))


def stop_name_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new releases into the stop name history table."""
    output_root = resolve_output_root(spark, output_dir)
    return changes.stop_name_history(
        read_table(spark, data_dir, "feed_files"), output_root
    )
