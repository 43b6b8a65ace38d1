"""Copy-on-write upserts into Parquet tables, using a plain job to rewrite affected partitions."""

from __future__ import annotations

import json
from collections.abc import Container, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from waystation.sources import storage
from waystation.sources.stored import (
    count_published_versions,
    get_published_folder,
    publishing,
    write_concurrently,
)

_MANIFEST_FILE = "_contents.json"


class TableUpsert(NamedTuple):
    """New ``rows`` that replace the stored rows matching ``keys`` under null-safe equality."""

    rows: DataFrame
    keys: DataFrame


class PartitionedTables:
    """Tables published together, each partitioned by an integer SQL expression over its key.

    A version folder contains the changed partitions in full and a manifest that locates the rest.
    Readers therefore scan one folder per partition, with no merge on read. The partition
    expressions must not change for the lifetime of ``root``.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_exprs: Mapping[str, str]
    ):
        self._spark = spark
        self._root = root
        self._parts = partition_exprs

    def n_versions(self) -> int:
        return count_published_versions(self._spark, self._root)

    def parts_of(self, name: str, keys: DataFrame) -> set[int]:
        """Return the table partitions that the given keys map to."""
        return set(keys.selectExpr(f"collect_set({self._parts[name]})").first()[0])

    def read(self, name: str, partitions: Container[int] | None = None) -> DataFrame:
        """Read the latest published version of a table, optionally limited to some partitions."""
        metadata = self._contents()[name]
        selected_partitions = (
            p
            for p in metadata["versions"]
            if partitions is None or int(p) in partitions
        )
        folders = [
            f"{self._root}/{metadata['versions'][p]}/{name}/part={p}"
            for p in selected_partitions
        ]
        return self._spark.read.schema(metadata["columns"]).parquet(*folders)

    def touched_parts(
        self, name: str, change: TableUpsert
    ) -> tuple[set[int], DataFrame]:
        """Return the partitions affected by an upsert and their rows after applying it."""
        partitions = self.parts_of(name, change.keys)
        if not self.n_versions():
            return partitions, change.rows
        keys = change.keys.select(struct("*").alias("changed")).distinct()
        is_changed = struct(*change.keys.columns) == col("changed")
        unchanged_rows = self.read(name, partitions).join(keys, is_changed, "left_anti")
        return partitions, unchanged_rows.unionByName(change.rows)

    def upsert(self, changes: Mapping[str, TableUpsert]) -> None:
        """Upsert into the given tables atomically. An interrupted run leaves them all unchanged."""
        manifest = self._contents() if self.n_versions() else {}

        def rewrite_partitions(name: str, df: DataFrame) -> dict:
            metadata = manifest.get(name, {"part": self._parts[name], "versions": {}})
            if metadata["part"] != self._parts[name]:
                raise ValueError(
                    f"{name} under {self._root} is split by {metadata['part']}"
                )
            affected_partitions, df = self.touched_parts(name, changes[name])
            partitioned_df = df.withColumn("part", expr(metadata["part"])).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(f"{folder}/{name}")
            entries = storage.list_names(self._spark, f"{folder}/{name}")
            versions = {
                p: version
                for p, version in metadata["versions"].items()
                if int(p) not in affected_partitions
            }
            versions |= {
                p: folder.rpartition("/")[2]
                for p in affected_partitions
                if f"part={p}" in entries
            }
            return metadata | {"columns": df.schema.toDDL(), "versions": versions}

        with publishing(self._spark, self._root) as folder:
            new_rows = {name: change.rows for name, change in changes.items()}
            manifest_json = json.dumps(
                manifest | write_concurrently(new_rows, rewrite_partitions)
            )
            storage.create_file(
                self._spark, f"{folder}/{_MANIFEST_FILE}", manifest_json
            )

    def _contents(self) -> dict[str, dict]:
        folder = get_published_folder(self._spark, self._root)
        return json.loads(storage.read_file(self._spark, f"{folder}/{_MANIFEST_FILE}"))
