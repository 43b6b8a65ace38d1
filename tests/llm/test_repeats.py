"""Test substring and suffix-array deduplication against brute-force sliding-window references."""

import random
import re
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpus import collect, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows
from waystation.llm import repeats, substring_dedup
from waystation.llm.substring_dedup import remove_repeated_passages
from waystation.llm.suffix_array_dedup import remove_repeated_bytes


def generate_overlapping_documents(n_docs):
    """Return documents where a third are exact duplicates and most others excerpt one passage."""
    rng = random.Random(1)
    passage = generate_text(1, 70).split()

    def make_text(n):
        start = rng.randrange(30)
        excerpt = rng.choice([" ", " ", " \n"]).join(
            passage[start : start + rng.randrange(5, 45)]
        )
        return f"{generate_text(n, rng.randrange(20))} {excerpt} {generate_text(-n - 5000, rng.randrange(20))}"

    rows = [
        (n, generate_text(2, 50) if n % 3 == 0 else make_text(n + 10))
        for n in range(n_docs)
    ]
    return rows + [
        (800, "la " * 400),
        (801, "la " * 14),
        (802, generate_text(3, 40) * 3),
    ]


def positions_to_spans(positions):
    runs = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(run) for _, run in runs)]


def remove_bytes_at(text, positions):
    return bytes(
        byte for offset, byte in enumerate(text.encode()) if offset not in positions
    )


def expected_passages(rows, width):
    def iter_windows(text):
        words = list(re.finditer(rb"(\S+)\s*", (text or "").encode()))
        for ngram in zip(*(words[shift:] for shift in range(width))):
            yield tuple(word[1] for word in ngram), range(
                ngram[0].start(), ngram[-1].end()
            )

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window, _ in iter_windows(text):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, text in rows:
        doc_windows = [] if doc_id is None else iter_windows(text)
        removed_offsets = {
            offset
            for window, span in doc_windows
            if first_doc_ids[window] < doc_id
            for offset in span
        }
        yield doc_id, positions_to_spans(removed_offsets), text and remove_bytes_at(
            text, removed_offsets
        ).decode()


def expected_bytes(rows, width):
    seen = set()
    removed_offsets = {row: set() for row in rows}
    for doc_id, text in sorted(row for row in removed_offsets if None not in row):
        data = text.encode()
        for offset in range(len(data) - width + 1):
            if data[offset : offset + width] in seen:
                removed_offsets[doc_id, text].update(range(offset, offset + width))
            seen.add(data[offset : offset + width])
    for doc_id, text in rows:
        kept_bytes = (
            None
            if text is None
            else remove_bytes_at(text, removed_offsets[doc_id, text])
        )
        yield doc_id, positions_to_spans(
            removed_offsets[doc_id, text]
        ), kept_bytes, text and kept_bytes.decode(errors="replace")


@pytest.fixture
def shares(monkeypatch):
    """Record the size of the largest shard (the ``share`` column) in each pass."""
    max_sizes, original_search = [], repeats._search

    def search_spy(sharded_df, config):
        totals = sharded_df.groupBy("share").sum("size").collect()
        max_sizes.append(max((total for _, total in totals), default=0))
        return original_search(sharded_df, config)

    monkeypatch.setattr(repeats, "_search", search_spy)
    return max_sizes


@pytest.mark.parametrize(
    "rows",
    [generate_overlapping_documents(60) + edge_case_rows(), []],
    ids=["odd", "empty"],
)
def test_passage_dedup_matches_reference(spark, rows):
    actual = collect(
        remove_repeated_passages(make_documents_df(spark, rows)),
        "removed_spans",
        "kept_text",
    )
    assert_same_rows(actual, expected_passages(rows, 13))


@pytest.mark.parametrize(
    "rows",
    [generate_overlapping_documents(60) + edge_case_rows(), []],
    ids=["odd", "empty"],
)
def test_byte_dedup_matches_reference(spark, rows):
    # These two documents diverge in the middle of a multi-byte UTF-8 character.
    rows = rows and [
        *rows,
        (700, generate_text(7, 30) + "é"),
        (701, generate_text(7, 30) + "è"),
    ]
    cleaned_df = remove_repeated_bytes(make_documents_df(spark, rows))
    actual = collect(cleaned_df, "removed_spans", "kept_bytes", "kept_text")
    assert_same_rows(actual, expected_bytes(rows, 100))


def test_passage_dedup_splits_skewed_data_across_shards(spark, shares):
    rows = generate_overlapping_documents(600)
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), shard_words=1500
    )
    assert_same_rows(
        collect(cleaned_df, "removed_spans", "kept_text"), expected_passages(rows, 13)
    )
    assert len(shares) > 1 and max(shares) < 2 * 1500


def test_byte_dedup_splits_skewed_data_across_shards(spark, shares):
    rows = [*generate_overlapping_documents(600), (803, "x" * 50_000)]
    cleaned_df = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=40, shard_bytes=8000
    )
    actual = collect(cleaned_df, "removed_spans", "kept_bytes", "kept_text")
    assert_same_rows(actual, expected_bytes(rows, 40))
    assert len(shares) > 1 and max(shares) < 2 * 8000


@pytest.fixture
def longest(monkeypatch):
    """Record the byte length of the longest passage sent to Python workers in each pass."""
    max_lengths, original_route = [], repeats._route

    def route_spy(passages_df, *args):
        max_lengths.append(passages_df.selectExpr("max(length(content))").first()[0])
        return original_route(passages_df, *args)

    monkeypatch.setattr(repeats, "_route", route_spy)
    return max_lengths


@pytest.mark.parametrize("width", [1, 5])
def test_passage_dedup_finds_duplicates_across_chunk_boundaries(spark, longest, width):
    def make_unique_words(n, indices):
        return "".join(f"é{n}ő{k}" + [" ", "\n\n", "\t "][k % 3] for k in indices)

    # Place a duplicate exactly one window long at every offset around a chunk boundary.
    shared_passage = make_unique_words(99, range(width))
    rows = [
        (
            n,
            " "
            + make_unique_words(n, range(n))
            + shared_passage
            + make_unique_words(n, range(n, 200 + n % 3)).rstrip(),
        )
        for n in range(40, 55)
    ]
    rows += [
        (60, " \n" * 1000),
        (61, make_unique_words(61, range(150 - width)) + shared_passage),
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), min_words=width, shard_words=200
    )
    assert_same_rows(
        collect(cleaned_df, "removed_spans", "kept_text"),
        expected_passages(rows, width),
    )
    assert max(longest) <= 11 * (50 + width - 1)


def test_byte_dedup_finds_duplicates_across_chunk_boundaries(spark, longest):
    # Place a duplicate exactly one window long at every offset around a chunk boundary.
    shared_substring = "".join(random.Random(0).choices("abcdefgh", k=40))
    prefixes = [
        "".join(random.Random(n).choices("stuvwxyz", k=955 + n)) for n in range(50)
    ]
    rows = [
        (n, prefix + shared_substring + "!" * (n % 2))
        for n, prefix in enumerate(prefixes)
    ]
    rows += [
        (60, generate_text(8, 1500) + "é" + generate_text(8, 700)),
        (61, generate_text(8, 1000)),
    ]
    cleaned_df = remove_repeated_bytes(
        make_documents_df(spark, rows), min_bytes=40, shard_bytes=2000
    )
    actual = collect(cleaned_df, "removed_spans", "kept_bytes", "kept_text")
    assert_same_rows(actual, expected_bytes(rows, 40))
    assert max(longest) == 1000 + 39


def test_passage_dedup_handles_hash_collisions_and_duplicate_ids(spark, monkeypatch):
    def constant_hashes(texts, words):
        return np.ones(len(words.starts), np.uint64)

    monkeypatch.setattr(substring_dedup, "token_hashes", constant_hashes)
    rows = [
        *generate_overlapping_documents(20),
        (50, generate_text(5, 20)),
        (50, "so " + generate_text(5, 20)),
        (51, generate_text(5, 4)),
    ]
    cleaned_df = remove_repeated_passages(make_documents_df(spark, rows), min_words=4)
    assert_same_rows(
        collect(cleaned_df, "removed_spans", "kept_text"), expected_passages(rows, 4)
    )
