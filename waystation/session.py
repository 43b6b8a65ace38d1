"""SparkSession builders with the configuration that the jobs were tuned for."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a hub station's skewed partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let each step of an iterative job generate identical code, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
)

_DEFAULTS_LOCK = Lock()
_default_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def cluster_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session with master, memory and ``spark.checkpoint.dir`` from ``spark-submit``."""
    builder = SparkSession.builder.appName("waystation")
    return builder.config(map=SPARK_CONF | (settings or {})).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session sized for a single city's feed."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # The driver and executor share a JVM, so generated code need not be compiled twice.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }
    return cluster_session(local_conf | (settings or {}))


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session.

    Settings are reference-counted, so each stays set until the last thread using it exits the block.
    """
    with _DEFAULTS_LOCK:
        ref_counts = _default_ref_counts.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(applied_keys)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            ref_counts.subtract(applied_keys)
            for key in applied_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)
