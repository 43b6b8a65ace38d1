"""Read the feed written by `sinks.publish_call_table`, so queries need not reload the raw feed."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from waystation.feed import Feed
from waystation.functions.clock import format_time_secs
from waystation.sources import storage
from waystation.sources.stored import get_published_folder

STOP_TIME_COLUMNS = {
    "trip_id": "string",
    "stop_sequence": "int",
    "stop_id": "string",
    "stop_name_normal": "string",
    "departure_secs": "int",
    "departure_hour": "int",
    "route_id": "string",
    "route_number": "string",
    "mode": "string",
    "service_id": "string",
    "direction_id": "int",
    "trip_headsign": "string",
    "is_last": "boolean",
}
# Additional columns needed to return exactly the same results as the raw feed.
FEED_COLUMNS = {
    "arrival_secs": "int",
    "shape_dist_traveled": "double",
    "n_copies": "bigint",
}
# The leading underscore makes Spark skip this folder when reading the call table.
SIDE_TABLES_FOLDER = "_feed"

_MAX_COPIES_PER_ARRAY = 10_000


class PublishedFeed(Feed):
    """A feed whose names are already normalized and whose times are already parsed.

    Stop times are partitioned by departure hour, so a query for one hour reads only that partition.
    The original text of unparseable times is not preserved.
    """

    @cached_property
    def routes(self) -> DataFrame:
        return self._tables["routes"]

    @cached_property
    def trips(self) -> DataFrame:
        return self._tables["trips"]

    @cached_property
    def stops(self) -> DataFrame:
        return self._tables["stops"]

    @cached_property
    def stop_times(self) -> DataFrame:
        return self._tables["stop_times"]


def read_published_feed(spark: SparkSession, root: str) -> PublishedFeed:
    """Read the latest feed published under ``root``, a drop-in replacement for the raw feed."""
    folder = get_published_folder(spark, root)
    tables = {
        name: spark.read.parquet(f"{folder}/{SIDE_TABLES_FOLDER}/{name}")
        for name in storage.list_names(spark, f"{folder}/{SIDE_TABLES_FOLDER}")
    }
    stop_times = (
        read_stored_stop_times(spark, folder)
        .selectExpr(
            "*", f"explode(sequence(n_copies, 1, {-_MAX_COPIES_PER_ARRAY})) AS n_left"
        )
        .selectExpr(
            "*", f"explode(sequence(1, least(n_left, {_MAX_COPIES_PER_ARRAY})))"
        )
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            "shape_dist_traveled",
            format_time_secs("arrival_secs").alias("arrival_time"),
            format_time_secs("departure_secs").alias("departure_time"),
            "arrival_secs",
            "departure_secs",
            "departure_hour",
        )
    )
    return PublishedFeed(tables | {"stop_times": stop_times})


def read_stored_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Read the deduplicated stop times in a published folder, each with its ``outcome``."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (STOP_TIME_COLUMNS | FEED_COLUMNS).items()
    )
    return spark.read.schema(f"{schema}, outcome string").parquet(folder)
