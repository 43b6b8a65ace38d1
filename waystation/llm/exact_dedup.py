"""Exact deduplication using deterministic text IDs, which unlike hashes cannot collide.

IDs are assigned with the naming algorithm of Karp, Miller and Rosenberg, "Rapid identification of
repeated patterns in strings, trees and arrays" (1972).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    sequence,
    shiftright,
    struct,
    transform,
    xxhash64,
)

from waystation.llm.frames import (
    WHITE_SPACE,
    evaluate_once,
    left_join_lookup,
    unused_column_prefix,
)
from waystation.operators.skew import find_hot_keys, salted_join
from waystation.sources.scratch import Materializer, materialize, workspace

_COPIES_PER_SALT_BUCKET = 256


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks from the text. Null becomes an empty string."""
    return reduce(replace, map(lit, WHITE_SPACE), coalesce(text, lit("")))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_white_space,
    block_bytes: int = 2048,
) -> DataFrame:
    """Group texts that match after ``normalise``, adding ``group_size``, ``keep_id`` and ``kept``.

    Each group's ``kept`` row is the one with the most characters before normalisation, with ties
    broken by the smallest ID. Texts are compared using `assign_text_ids`. The input is materialized
    once so that the generated row IDs stay stable if an executor is lost.

    Null text is treated as an empty string, and texts are compared in full regardless of length.
    Fully identical rows are counted separately, and exactly one is kept. Null IDs sort last.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    rank_col = unused_column_prefix(docs)
    rank_expr = """struct(-nvl(length(text), 0) AS shortness, doc_id IS NULL AS lacks_id, doc_id,
                           monotonically_increasing_id() AS row)"""
    ranked_df = materialize(docs.withColumn(rank_col, expr(rank_expr)))
    row_id = col(rank_col)["row"].alias("row")
    with workspace(docs.sparkSession) as materializer:
        text_ids_df = assign_text_ids(
            ranked_df.select(row_id, normalise(col("text"))), block_bytes, materializer
        )
        members_df = materializer(
            text_ids_df.join(
                ranked_df.select(row_id, col(rank_col).alias("rank")), "row"
            )
        )
        groups_df = members_df.groupBy("identity").agg(
            expr("count(*) AS group_size"), expr("min(rank) AS first")
        )
        dedup_flags_df = materialize(
            salted_join(members_df, groups_df, ["identity"]).selectExpr(
                "row",
                "first.doc_id AS keep_id",
                "group_size",
                "row = first.row AS kept",
            )
        )
    return left_join_lookup(ranked_df, dedup_flags_df, row=row_id).drop(rank_col)


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, with their original columns unchanged."""
    packed_df = docs.select("doc_id", "text", expr("struct(* EXCEPT (text)) AS rest"))
    deduplicated_df = mark_exact_duplicates(packed_df, normalise).filter("kept")
    return deduplicated_df.select(
        *(
            "text" if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


def assign_text_ids(
    texts: DataFrame, block_bytes: int, materializer: Materializer = materialize
) -> DataFrame:
    """Return each ``row`` with its text's ``identity``, given (unique row ID, text) pairs.

    Texts are split into blocks of ``block_bytes``, which are sorted to give equal blocks the same
    integer ID. Pairs of adjacent IDs form the blocks of the next level, until each text is reduced
    to one ID. Two texts have the same final level and ID if and only if they are equal. Only the
    first level shuffles text, and a text of n blocks needs log n more levels. Null is treated as an
    empty string.
    """

    def split_into_blocks(data: Column) -> Column:
        starts = sequence(lit(1), greatest(length(data), lit(1)), lit(block_bytes))
        return transform(starts, lambda start: data.substr(start, lit(block_bytes)))

    blocks_df = (
        texts.toDF("row", "text")
        .select(
            "row",
            evaluate_once(expr("binary(nvl(text, ''))"), split_into_blocks).alias(
                "blocks"
            ),
        )
        .selectExpr("row", "size(blocks) - 1 AS last", "blocks")
        .selectExpr("row", "last", "posexplode_outer(blocks) AS (place, block)")
    )
    resolved_dfs = []
    for level in count():
        block_ids_df = _assign_block_ids(blocks_df, materializer)
        identity_expr = f"struct({level} AS level, name) AS identity"
        resolved_dfs.append(
            block_ids_df.filter("last = 0").selectExpr("row", identity_expr)
        )
        if (multi_block_df := block_ids_df.filter("last > 0")).select("row").isEmpty():
            return reduce(DataFrame.union, resolved_dfs)
        pair_keys = (shiftright(name, 1).alias(name) for name in ("last", "place"))
        pair_ids = (
            expr(f"max(name) FILTER (WHERE place % 2 = {parity})") for parity in (0, 1)
        )
        blocks_df = multi_block_df.groupBy("row", *pair_keys).agg(
            struct(*pair_ids).alias("block")
        )


def _assign_block_ids(blocks_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Replace each ``block`` with an ID, ``name``: the lowest serial number among equal blocks.

    Hashes only detect hot blocks and never decide equality. Hot blocks are salted and sorted in
    several buckets to limit skew, then a second sort merges their per-bucket IDs.
    """
    blocks_df = blocks_df.withColumn("hash", xxhash64("block"))
    hash_counts_df = blocks_df.groupBy("hash").agg(expr("count(*) AS n_rows"))
    hot_keys_df = find_hot_keys(hash_counts_df, _COPIES_PER_SALT_BUCKET)
    salt = expr(f"pmod(xxhash64(row, place), ceil(n_rows / {_COPIES_PER_SALT_BUCKET}))")
    block_ids_df = materializer(
        blocks_df.join(hot_keys_df, "hash", "left")
        .withColumns({"share": salt, "serial": monotonically_increasing_id()})
        .withColumn(
            "name", F.min("serial").over(Window.partitionBy("hash", "share", "block"))
        )
        .selectExpr(
            "row",
            "last",
            "place",
            "name",
            "IF(share >= 0 AND serial = name, block, NULL) block",
        )
    )
    canonical_id = F.min("name").over(Window.partitionBy("block")).alias("first")
    id_mapping_df = block_ids_df.filter("block IS NOT NULL").select(
        "name", canonical_id
    )
    if id_mapping_df.select("name").isEmpty():
        return block_ids_df.drop("block")
    joined_df = block_ids_df.join(materializer(id_mapping_df), "name", "left")
    return joined_df.selectExpr("row", "last", "place", "nvl(first, name) AS name")
