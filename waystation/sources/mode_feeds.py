"""Split a feed into one self-contained CSV feed folder per transport mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from waystation.feed import Feed
from waystation.functions.modes import mode_name
from waystation.schemas import SCHEDULE_SCHEMAS, STOP_TIMES
from waystation.sources import storage
from waystation.sources.csv_feed import CSV_OPTIONS, csv_header
from waystation.sources.scratch import materialize
from waystation.sources.stored import (
    get_published_folder,
    publishing,
    write_concurrently,
)


def export_mode_feeds(feed: Feed, root: str) -> DataFrame:
    """Publish a feed folder ``<mode>/`` for each mode and return ``n_records`` for each file.

    A folder contains the mode's routes, their trips in file order, those trips' distinct stop times
    at existing stops, and those stops with their parent stations. Each table is a folder of ordered
    part files, so no single task has to write all of it. Routes without a mode go to ``unknown``.
    """
    spark = feed.spark
    with publishing(spark, root) as folder:
        write_concurrently(
            _build_tables_by_mode(feed),
            lambda name, df: df.select(*csv_header(name), "mode")
            .write.options(**CSV_OPTIONS)
            .partitionBy("mode")
            .csv(f"{folder}/_by_table/{name}"),
        )
        _move_partitions_to_mode_folders(spark, folder)
    return count_records(spark, get_published_folder(spark, root))


def count_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and return ``n_records`` for each ``mode`` and ``file_name``."""
    if all(name.startswith("_") for name in storage.list_names(spark, folder)):
        return spark.createDataFrame(
            [], "mode string, file_name string, n_records bigint"
        )
    # Read headers as rows so that files with no records still appear in the result.
    rows = spark.read.options(**CSV_OPTIONS).csv(
        f"{folder}/[^_]*/*.txt",
        schema="first_field string",
        header=False,
        multiLine=True,
    )
    return (
        rows.groupBy(expr("_metadata.file_path AS piece"))
        .count()
        .groupBy(
            expr("split_part(piece, '/', -3) AS mode"),
            expr("split_part(piece, '/', -2) AS file_name"),
        )
        .agg(expr("sum(count - 1) AS n_records"))
    )


def _build_tables_by_mode(feed: Feed) -> dict[str, DataFrame]:
    routes = feed.routes.withColumn("mode", coalesce(mode_name(), lit("unknown")))
    trips = materialize(
        feed.trips.drop("trip_headsign_normal").join(
            routes.select("route_id", "mode"), "route_id"
        )
    )
    stop_times = feed.stop_times.select(*STOP_TIMES.columns).join(
        trips.select("trip_id", "mode"), "trip_id"
    )
    referenced_stops = (
        stop_times.select("stop_id", "mode")
        .distinct()
        .join(feed.stops, "stop_id")
        .selectExpr("explode(array(stop_id, parent_station)) AS stop_id", "mode")
        .distinct()
    )
    return {
        "routes": routes,
        "trips": trips.orderBy("mode", "trip_ord"),
        "stops": feed.stops.join(referenced_stops, "stop_id"),
        "stop_times": stop_times.join(feed.stops, "stop_id", "left_semi").distinct(),
    }


def _move_partitions_to_mode_folders(spark: SparkSession, folder: str) -> None:
    """Move Spark's ``<table>/mode=<mode>`` partition folders to ``<mode>/<table>.txt``."""

    def list_modes(table_name: str) -> list[str]:
        entries = storage.list_names(spark, f"{folder}/_by_table/{table_name}")
        return [
            entry.removeprefix("mode=")
            for entry in entries
            if entry.startswith("mode=")
        ]

    modes = list_modes("routes")
    for schema in SCHEDULE_SCHEMAS:
        written_modes = list_modes(schema.name)
        for mode in modes:
            target = f"{folder}/{mode}/{schema.file_name}"
            if mode in written_modes:
                storage.move(
                    spark, f"{folder}/_by_table/{schema.name}/mode={mode}", target
                )
            else:
                header = ",".join(csv_header(schema.name))
                storage.create_file(spark, f"{target}/part-00000.csv", f"{header}\n")
