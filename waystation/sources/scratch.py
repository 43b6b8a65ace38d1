"""Materialize intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A materialized table truncates lineage, survives executor loss and gives the planner accurate size
statistics, so downstream joins broadcast it only if it is actually small.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from waystation.session import defaults
from waystation.sources import storage

Materializer = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_run_folders: dict[str, str] = {}


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's scratch folder, shared by all executors and deleted on exit."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _run_folders:
        _run_folders[shared_folder] = storage.create_run_folder(spark, shared_folder)
    return _run_folders[shared_folder]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the folder returned by `get_run_folder`."""
    return f"{get_run_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once by writing it to scratch storage and reading it back."""
    return _write_and_reload(table, new_scratch_path(table.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose tables are bound to ``spark`` and deleted on context exit."""

    def materialize_table(table: DataFrame) -> DataFrame:
        materialized = _write_and_reload(table, path := f"{folder}/table-{uuid4().hex}")
        if table.sparkSession is spark:
            return materialized
        return spark.read.schema(table.schema).parquet(path)

    with storage.temporary_folder(spark, get_run_folder(spark)) as folder:
        yield materialize_table


class RollingMaterializer:
    """A materializer for loop state that deletes each table once the next one is written."""

    def __init__(self):
        self._held = ExitStack()

    def __call__(self, table: DataFrame) -> DataFrame:
        with self._held.pop_all():
            path, cleanup = storage.create_folder(
                table.sparkSession, get_run_folder(table.sparkSession)
            )
            self._held.callback(cleanup)
            return _write_and_reload(table, f"{path}/table")


class SeriesMaterializer:
    """A materializer that retains each iteration's table so all can be read in a single scan."""

    def __init__(self, first: DataFrame):
        self._spark = first.sparkSession
        self._folder, self._remove = storage.create_folder(
            self._spark, get_run_folder(self._spark)
        )
        self._n_tables = 0
        self.add(first)

    def add(self, table: DataFrame) -> None:
        """Materialize a table as ``last``. It must have the same columns as the first table."""
        self.last = _write_and_reload(table, f"{self._folder}/step-{self._n_tables}")
        self._n_tables += 1

    def all(self) -> DataFrame:
        reader = self._spark.read.schema(self.last.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._folder)

    def close(self) -> None:
        """Delete the materialized tables."""
        self._remove()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each write cleans up its upstream shuffle files."""
    return defaults(spark, _SHUFFLE_CLEANUP_CONF)


def _write_and_reload(table: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(table.sparkSession):
        table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _create_local_temp_folder()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="waystation-")
