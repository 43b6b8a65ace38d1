"""Tests for benchmark decontamination, validated against a brute-force sliding-window search."""

import re

import numpy as np
import pytest

from tests.llm.corpus import collect, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, make_df
from waystation.llm import decontamination
from waystation.llm.decontamination import mark_contamination

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (10, generate_text(1, 12)),
    (2, "Two, words!"),
    (2, "Two, words!"),
    (3, "É"),
    (4, None),
    (5, "?!"),
    (None, "no id here"),
]
DOCUMENT_ROWS = [
    (1, f"Before. {generate_text(1, 11).replace('n', 'N')} -- after"),
    (2, generate_text(1, 9)),
    (3, "TWO\nwords two_words; two swords, two"),
    (4, "words é"),
    (5, f"{generate_text(50, 30_000)} É no id here"),
]
ADDED_COLUMNS = [
    "n_words",
    "n_hit",
    "item_ids",
    "contaminated",
    "kept_text",
    "hit_words",
    "removed_spans",
]


def find_word_matches(text):
    return list(
        re.finditer(rb"([0-9a-z\x80-\xff]+)[^0-9a-z\x80-\xff]*", text.encode().lower())
    )


def expected_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = [word[1] for word in find_word_matches(text or "")]
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words, hit_positions, matched_ids = find_word_matches(text or ""), set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(
                    tuple(word[1] for word in words[start : start + width])
                ):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= ids - {None}
        kept_bytes = bytearray((text or "").encode())
        for position in sorted(hit_positions, reverse=True):
            del kept_bytes[slice(*words[position].span())]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids), bool(
            hit_positions
        ), text and kept_bytes.decode()


def check(spark, rows, items, **options):
    benchmark_df = make_df(spark, "item_id bigint, text string", items)
    actual = collect(
        mark_contamination(make_documents_df(spark, rows), benchmark_df, **options),
        *ADDED_COLUMNS,
    )
    assert_same_rows([row[:-2] for row in actual], expected_contamination(rows, items))
    return actual


def test_single_pass_and_multi_pass_results_match(spark):
    rows = DOCUMENT_ROWS + edge_case_rows()
    single_pass_rows = check(spark, rows, BENCHMARK_ITEMS)
    assert (1, 13, 11, [1, 10], True, "Before. after") in [
        row[:-2] for row in single_pass_rows
    ]
    assert_same_rows(
        check(spark, rows, BENCHMARK_ITEMS, broadcast_bytes=1200), single_pass_rows
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (DOCUMENT_ROWS[:4], [])]
)
def test_empty_tables(spark, rows, items):
    check(spark, rows, items)


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    def constant_hashes(texts, words):
        return np.ones(len(words.starts), np.uint64)

    monkeypatch.setattr(decontamination, "token_hashes", constant_hashes)
    check(spark, DOCUMENT_ROWS[:4], BENCHMARK_ITEMS)
