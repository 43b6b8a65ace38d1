"""Tests for exact deduplication, validated against in-memory grouping by full normalized text."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit, lower

from tests.llm.corpus import collect, make_documents_df, edge_case_rows
from tests.support import assert_same_rows, rows
from waystation.llm import exact_dedup
from waystation.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    assign_text_ids,
)


def expected_marks(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        normalized = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    return [
        (member[-1], min(members)[-1], len(members), rank == 0)
        for members in groups.values()
        for rank, member in enumerate(sorted(members))
    ]


def collect_duplicate_marks(docs, **options):
    return collect(
        mark_exact_duplicates(docs, **options), "keep_id", "group_size", "kept"
    )


def test_edge_cases_and_long_texts_differing_in_prefix_or_suffix(spark):
    long_text = dict(edge_case_rows())[905]
    variants = [
        long_text.replace(" ", "\t\n"),
        f"{long_text}x",
        f"x{long_text}",
        "o n\x0ce",
        "o ne",
        "🙂 ",
        "🙂",
    ]
    records = [*edge_case_rows(), *enumerate(variants)]
    assert_same_rows(
        collect_duplicate_marks(make_documents_df(spark, records)),
        expected_marks(records),
    )


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_small_blocks_with_many_duplicates(spark, block_bytes):
    rng = random.Random(block_bytes)
    texts = ["".join(rng.choices("aé ", k=rng.randint(0, 9))) for _ in range(1500)]
    records = list(enumerate(texts + ["a" * n for n in range(20)] + ["a aaaaé"] * 800))
    actual = collect_duplicate_marks(
        make_documents_df(spark, records), block_bytes=block_bytes
    )
    assert_same_rows(actual, expected_marks(records))


def test_text_ids_are_unaffected_by_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *columns: lit(0).cast("long"))
    texts_df = spark.range(900).selectExpr("id", "repeat(string(id % 300), 3) AS text")
    groups = defaultdict(set)
    for row_id, text_id in rows(assign_text_ids(texts_df, block_bytes=2)):
        groups[text_id].add(row_id)
    assert sorted(map(sorted, groups.values())) == [
        [n, n + 300, n + 600] for n in range(300)
    ]


@pytest.mark.parametrize(
    ("records", "kept"),
    [
        ([], []),
        ([(3, "AB"), (2, "ab"), (2, "ab"), (1, "a b"), (5, None), (4, "")], [1, 2, 4]),
    ],
)
def test_drop_duplicates_with_custom_normalizer_preserves_columns(spark, records, kept):
    docs = make_documents_df(spark, records).withColumn("kept", lit("extra"))
    deduplicated_df = drop_exact_duplicates(docs, lower)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"), [(doc_id, "extra") for doc_id in kept]
    )
