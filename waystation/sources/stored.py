"""Publish versioned results atomically.

Each attempt writes to its own folder and then creates an empty commit marker under ``_commits``.
Readers see only committed versions, so an interrupted run exposes no partial output and is safe to
retry. Nothing is overwritten or deleted; expiring old versions is left to the storage system's
retention policy. Each root supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waystation.sources import storage

_Result = TypeVar("_Result")


@contextmanager
def publishing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version folder under ``root`` and commit it as the latest version on success."""
    version = f"{count_published_versions(spark, root):010d}-{uuid4().hex}"
    yield f"{root}/{version}"
    storage.create_file(spark, f"{root}/_commits/{version}")


def count_published_versions(spark: SparkSession, root: str) -> int:
    """Return the number of versions published under ``root``."""
    versions = storage.list_names(spark, f"{root}/_commits")
    return int(versions[-1].partition("-")[0]) + 1 if versions else 0


def get_published_folder(spark: SparkSession, root: str) -> str:
    """Return the folder of the latest version published under ``root``."""
    versions = storage.list_names(spark, f"{root}/_commits")
    if not versions:
        raise FileNotFoundError(f"nothing has been published under {root}")
    return f"{root}/{versions[-1]}"


def write_concurrently(
    tables: Mapping[str, DataFrame], write_fn: Callable[[str, DataFrame], _Result]
) -> dict[str, _Result]:
    """Run ``write_fn(name, df)`` on all tables concurrently so small ones don't idle the cluster."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(df.sparkSession)(write_fn), name, df
            )
            for name, df in tables.items()
        }
    return {name: future.result() for name, future in futures.items()}
