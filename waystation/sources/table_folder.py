"""Read input tables stored in a single folder, each as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from waystation.feed import Feed
from waystation.schemas import TABLE_SCHEMAS
from waystation.sources import storage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name].ddl).parquet(
        f"{folder}/{name}.parquet"
    )


def read_feed(spark: SparkSession, folder: str) -> Feed:
    """Read a feed from a table folder. Tables are opened lazily, when a job uses them."""
    return Feed(_TableFolder(spark, folder))


def get_table_glob(folder: str, name: str) -> str:
    """Return a glob for reading a table as a stream, whether it is a single file or a folder."""
    return f"{folder}/{{{name}.parquet}}"


class _TableFolder(Mapping[str, DataFrame]):
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        file_names = storage.list_names(spark, folder)
        self._names = [
            name for name in TABLE_SCHEMAS if f"{name}.parquet" in file_names
        ]

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return read_table(self._spark, self._folder, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)
