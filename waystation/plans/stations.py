"""Jobs for stations and their names, as spelled in the feed and in rider requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waystation.operators import demand, stations
from waystation.plans.inputs import resolve_output_root, read_journey_requests
from waystation.sources import sinks
from waystation.sources.table_folder import read_feed


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all stop names, route descriptions and headsigns into search keys."""
    return stations.search_keys(read_feed(spark, data_dir))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every station with its stops, name variants and spatial extent."""
    return stations.station_directory(read_feed(spark, data_dir))


def similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate station names that are likely caused by typos."""
    return stations.similar_station_names(read_feed(spark, data_dir))


def walking_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find platforms of different stations that are within walking distance of each other."""
    return stations.walking_transfers(read_feed(spark, data_dir))


def station_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group platforms into physical interchange complexes."""
    return stations.station_complexes(read_feed(spark, data_dir))


def resolve_request_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write journey requests with their resolved stations, and quarantine invalid requests."""
    output_root = resolve_output_root(spark, output_dir)
    return sinks.publish_resolved_requests(
        read_feed(spark, data_dir), read_journey_requests(spark, data_dir), output_root
    )


def suggest_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest station names for unmatched names in requests."""
    return demand.suggest_station_names(
        read_feed(spark, data_dir), read_journey_requests(spark, data_dir)
    )
