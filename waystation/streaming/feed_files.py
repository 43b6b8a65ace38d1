"""Streaming ingestion of operators' feed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waystation.schemas import FEED_FILES
from waystation.sources.parted import TableUpsert
from waystation.sources.releases import (
    LAYOUTS,
    RELEASE_KEY,
    find_complete_releases,
    build_typed_tables,
    filter_usable_files,
)
from waystation.sources.scratch import Materializer
from waystation.sources.stored import write_concurrently
from waystation.streaming.job import UpsertingJob


class FeedIngest(UpsertingJob):
    """Promotes each operator's latest complete release to be its current one.

    Files are kept in a staging table until their release is complete. The operator's rows in all
    four tables are then replaced in one commit, unless it already has a higher release. Tables are
    split by operator into ``n_partitions``, and a batch rewrites only the affected partitions.
    """

    layout = FEED_FILES

    def __init__(self, spark: SparkSession, root: str, n_partitions: int = 16):
        table_names = ["waiting", "feeds", *(table.name for table in LAYOUTS)]
        super().__init__(
            spark, root, **dict.fromkeys(table_names, f"pmod(feed_id, {n_partitions})")
        )

    def updates(self, stream_df: DataFrame) -> DataFrame:
        return filter_usable_files(stream_df)

    def changes(
        self, batch_df: DataFrame, materializer: Materializer
    ) -> dict[str, TableUpsert]:
        files, current = batch_df, batch_df.limit(0)
        if self.tables.n_versions():
            partitions = self.tables.parts_of("feeds", batch_df)
            staged_files = self.tables.read("waiting", partitions).join(
                batch_df, RELEASE_KEY, "left_semi"
            )
            files = files.unionByName(materializer(staged_files))
            current = self.tables.read("feeds", partitions)
        complete_releases = materializer(find_complete_releases(files))
        new_releases = materializer(
            complete_releases.groupBy("feed_id")
            .agg(expr("max(struct(release_no, ready_at)) AS newest"))
            .join(
                current.selectExpr("feed_id", "release_no AS current_release"),
                "feed_id",
                "left",
            )
            .filter("current_release IS NULL OR newest.release_no > current_release")
            .select("feed_id", "newest.*")
        )
        typed_tables = write_concurrently(
            build_typed_tables(files, new_releases), lambda _, df: materializer(df)
        )
        records = reduce(
            DataFrame.union,
            (
                df.selectExpr("feed_id", f"'{name}' AS name")
                for name, df in typed_tables.items()
            ),
        )
        counts = records.groupBy("feed_id").agg(
            *(expr(f"count_if(name = '{name}') AS n_{name}") for name in typed_tables)
        )
        replacements = typed_tables | {
            "feeds": new_releases.join(counts, "feed_id", "left").fillna(0)
        }
        return {
            "waiting": TableUpsert(
                files.join(complete_releases, RELEASE_KEY, "left_anti"),
                batch_df.select(RELEASE_KEY),
            ),
            **{
                name: TableUpsert(df, new_releases.select("feed_id"))
                for name, df in replacements.items()
            },
        }

    def result(self) -> DataFrame:
        """Return each operator's current release, with its ready time and record counts."""
        return self.tables.read("feeds")

    def current(self, name: str) -> DataFrame:
        """Return all operators' current ``routes``, ``trips``, ``stops`` or ``stop_times``."""
        return self.tables.read(name)
