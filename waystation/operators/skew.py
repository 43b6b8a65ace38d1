"""Utilities for skewed data, where a hot key such as a hub station holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from waystation.sources.scratch import materialize

# Maximum number of keys treated as hot. Any key beyond the limit holds under 0.01% of the rows
# and is processed without skew handling, which gives the same result.
HOT_KEY_LIMIT = 10_000

_COPIES_PER_ROW = 10_000


def find_hot_keys(key_counts: DataFrame, threshold: int) -> DataFrame:
    """Return the largest keys with ``n_rows`` above ``threshold``, capped for broadcasting."""
    hot_keys = key_counts.filter(f"n_rows > {threshold}").orderBy(
        desc("n_rows"), *key_counts.columns
    )
    return broadcast(hot_keys.limit(HOT_KEY_LIMIT))


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key without preventing skew join optimisation on that key.

    Spark splits a skewed join only if it shuffles both sides itself, and the result of a plain
    ``groupBy`` is already partitioned by the key. Also grouping by the key's hash produces the
    same groups but hides that partitioning from the planner.
    """
    hashed = df.withColumn("key_hash", F.hash(*keys))
    if not aggregates:
        return hashed.select(*keys, "key_hash").distinct().drop("key_hash")
    return hashed.groupBy(*keys, "key_hash").agg(*aggregates).drop("key_hash")


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Co-locate rows by ``column``, splitting partitions that are too large for one task.

    Use before a fan-out step so its output can be partially aggregated before the next shuffle.
    """
    return (
        df.withColumn("bucket", F.hash(column))
        .hint("rebalance", "bucket")
        .drop("bucket")
    )


def repartition_for_fanout(
    df: DataFrame, *columns: str | Column, at_least: int = 1
) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out step.

    Spark sizes tasks by input bytes, so it would give such a step too few tasks. ``at_least``
    sets a minimum partition count for steps that need more parallelism.
    """
    return df.repartition(max(_get_shuffle_partitions(df), at_least), *columns)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_share: int = 256
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread them across tasks.

    A hot key's left rows are hashed into salt buckets, and its right rows are replicated to each.
    """
    keys = list(keys)
    key_counts = left.groupBy(*keys).agg(expr("count(*) AS n_rows"))
    hot_keys = find_hot_keys(key_counts, rows_per_share).selectExpr(
        *keys,
        f"least(ceil(n_rows / {rows_per_share}), {4 * _get_shuffle_partitions(left)}) AS n_shares",
    )
    salted_left = left.join(hot_keys, keys, "left").selectExpr(
        *left.columns,
        f"pmod(xxhash64({', '.join(left.columns)}), nvl(n_shares, 1)) AS share",
    )
    replicated_right = right.join(hot_keys, keys, "left").selectExpr(
        *right.columns, "explode(sequence(0, nvl(n_shares, 1) - 1)) AS share"
    )
    # Avoid a broadcast join: the inputs are often exploded, so Spark underestimates their size.
    return (
        repartition_for_fanout(salted_left, *keys, "share")
        .join(replicated_right.hint("merge"), [*keys, "share"])
        .drop("share")
    )


def collect_bounded_lists(
    df: DataFrame, keys: Sequence[str], alias: str, length: int = 256
) -> DataFrame:
    """Collect non-key columns per key, splitting hot keys into lists of about ``length`` rows."""
    keys, value_columns = list(keys), [
        column for column in df.columns if column not in keys
    ]
    hot_keys = find_hot_keys(df.groupBy(*keys).agg(expr("count(*) AS n_rows")), length)
    salt = expr(
        f"pmod(xxhash64({', '.join(value_columns)}), ceil(n_rows / {length})) AS share"
    )
    salted_groups = df.join(hot_keys, keys, "left").groupBy(*keys, salt)
    return salted_groups.agg(collect_list(struct(*value_columns)).alias(alias)).drop(
        "share"
    )


def add_distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add ``position``, a one-based row number per key, without sending a whole key to one task.

    Rows are range-partitioned and sorted by key and ``order_by``, so a large key spans multiple
    partitions even if its rows are identical. Each partition is numbered locally, then offset by
    the key's row count in earlier partitions. Both sets of generated ids are materialized
    immediately, so task retries cannot change them.
    """
    with_ids = materialize(df.withColumn("serial", monotonically_increasing_id()))
    ranked = materialize(
        with_ids.orderBy(*keys, *order_by, "serial").withColumns(
            {"serial": monotonically_increasing_id(), "task": spark_partition_id()}
        )
    ).withColumn("piece", struct(struct(*keys).alias("key"), "task"))
    n_preceding = (
        "sum(n_rows) OVER (PARTITION BY piece.key ORDER BY piece.task) - n_rows"
    )
    offsets = (
        ranked.groupBy("piece")
        .agg(expr("count(*) AS n_rows"), expr("min(serial) AS first_serial"))
        .selectExpr("piece", f"{n_preceding} + 1 - first_serial AS shift")
    )
    return ranked.join(offsets, "piece").selectExpr(
        *df.columns, "serial + shift AS position"
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``n_copies`` rows, with ``position`` counting up to ``last_position``.

    Rows with a very large ``n_copies`` are split into chunks and exploded across multiple tasks.
    """
    passthrough_columns = [
        column for column in df.columns if column not in ("n_copies", "last_position")
    ]
    chunks = df.selectExpr(
        "*",
        f"""explode(sequence(last_position - n_copies + 1, last_position, {_COPIES_PER_ROW}))
            AS first_position""",
    )
    return repartition_for_fanout(
        chunks, *passthrough_columns, "first_position"
    ).selectExpr(
        *passthrough_columns,
        f"""explode(sequence(first_position,
                             least(first_position + {_COPIES_PER_ROW} - 1, last_position)))
            AS position""",
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    """Return ``spark.sql.shuffle.partitions`` if set, otherwise the default parallelism."""
    spark = df.sparkSession
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or spark.sparkContext.defaultParallelism)
