"""Tests for collocation mining and its tries, validated against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS, edge_case_rows
from tests.support import assert_same_rows, rows, make_df
from waystation.llm import frequent_phrases
from waystation.llm.collocations import mine_collocations, score_phrases
from waystation.llm.double_array import DEAD, build_trie

IDIOMS = [
    "over and OVER and over again",
    "Écoute moi bien",
    "new york",
    "new york city",
]


def corpus():
    rng = random.Random(0)
    words = [f"w{n}" for n in range(400)] + IDIOMS + [*".,;:!?\n\r\x0b\t", " "]
    weights = [1 / (n + 1) for n in range(400)] + [0.05] * 15
    languages = rng.choices(["en", "en", "a b", "und", None], k=400)
    records = [
        (lang, " ".join(rng.choices(words, weights, k=80))) for lang in languages
    ]
    repetitive_records = [
        ("xx", "la " * 150_000),
        *[("", " ".join(rng.choices(words[:60], k=3000)))] * 6,
    ]
    return (
        records + repetitive_records + [("odd", text) for _, text in edge_case_rows()]
    )


def make_documents_df(spark, records):
    docs = make_df(spark, "lang string, text string", records).repartition(3)
    return docs.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "phrase", "a", "n"], lit("extra"))
    )


def expected_collocations(
    records, min_count, max_words=5, top_n=2000, covered_percent=100
):
    counts_by_lang = defaultdict(Counter)
    expected = []
    for lang, text in records:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(r"[^ \t]+", clause.decode())
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[shift:] for shift in range(size)))
                )
    for lang, counts in counts_by_lang.items():
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        covered = {
            subphrase
            for words in candidates
            for subphrase in (
                words[i:j] for j in range(len(words) + 1) for i in range(j)
            )
            if subphrase != words
            and 100 * counts[words] >= covered_percent * counts[subphrase]
        }
        scored = []
        for words in candidates - covered:
            splits = (
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            )
            score, _, *split_counts = min(
                (1000 * counts[words] * total_words // (a * b), k, a, b)
                for k, a, b in splits
            )
            scored.append(
                (" ".join(words), counts[words], *split_counts, total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        expected += [(lang, rank, *row) for rank, row in enumerate(scored[:top_n], 1)]
    return expected


@pytest.mark.parametrize(
    ("broadcast_bytes", "shuffled_lengths"),
    [(64 << 20, [1]), (250_000, [1]), (0, [1, 2, 3, 4, 5])],
)
def test_results_match_with_and_without_tries(
    spark, monkeypatch, broadcast_bytes, shuffled_lengths
):
    ngram_lengths = []
    original_count_windows = frequent_phrases._count_windows

    def spy_count_windows(texts, n_words):
        ngram_lengths.append(n_words)
        return original_count_windows(texts, n_words)

    monkeypatch.setattr(frequent_phrases, "_count_windows", spy_count_windows)
    # Use small sizes so that many phrases span row and chunk boundaries.
    monkeypatch.setattr(frequent_phrases, "_ROW_WORDS", 7)
    monkeypatch.setattr(frequent_phrases, "_WORDS_AT_ONCE", 5000)
    result_df = mine_collocations(
        make_documents_df(spark, corpus()), 5, broadcast_bytes=broadcast_bytes
    )
    expected = expected_collocations(corpus(), 5)
    assert {row[2].count(" ") for row in expected} == {1, 2, 3, 4}
    assert_same_rows(result_df, expected)
    assert ngram_lengths == shuffled_lengths


def test_candidates_over_broadcast_limit_are_sharded_across_tries(spark, monkeypatch):
    tries = []
    original_build_trie = frequent_phrases.build_trie

    def spy_build_trie(*args):
        tries.append(original_build_trie(*args))
        return tries[-1]

    monkeypatch.setattr(frequent_phrases, "build_trie", spy_build_trie)
    words = random.Random(1).choices([f"w{n}" for n in range(60)], k=2500)
    records = [("en", " ".join(words))] * 2
    options = {"min_count": 2, "max_words": 3, "top_n": 10_000}
    result_df = mine_collocations(
        make_documents_df(spark, records), **options, broadcast_bytes=25_000
    )
    assert_same_rows(result_df, expected_collocations(records, **options))
    built_tries = [trie for trie in tries if trie is not None]
    n_tries_by_depth = Counter(trie.depth for trie in built_tries)
    assert n_tries_by_depth[2] > 1 and n_tries_by_depth[3] > 1
    assert max(trie.base.nbytes + trie.check.nbytes for trie in built_tries) <= 25_000


def test_non_default_parameters(spark):
    options = {"min_count": 12, "max_words": 3, "top_n": 15, "covered_percent": 40}
    result_df = mine_collocations(make_documents_df(spark, corpus()), **options)
    assert_same_rows(result_df, expected_collocations(corpus(), **options))


@pytest.mark.parametrize("records", [[], [(None, None)], [("en", "a. a. a. b c")]])
def test_no_candidates_returns_no_rows(spark, records):
    assert rows(mine_collocations(make_documents_df(spark, records), 2)) == []


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 1
    left_count = 3 * 10**14 + 7
    right_count = 10**15 - 1
    other_count = 10**17
    counts = [
        ("en", *row)
        for row in [
            ("x y", phrase_count),
            ("x", left_count),
            ("y", right_count),
            (None, other_count),
        ]
    ]
    scored_df = score_phrases(
        make_df(spark, "lang string, phrase string, count bigint", counts)
    )
    total = left_count + right_count + other_count
    assert rows(scored_df) == [
        (
            "en",
            "x y",
            phrase_count,
            left_count,
            right_count,
            total,
            1000 * phrase_count * total // (left_count * right_count),
        )
    ]


@pytest.mark.parametrize("n_symbols", [3, 255, 256, 70_000])
def test_trie_accepts_exactly_its_keys(n_symbols):
    rng = np.random.default_rng(n_symbols)
    text = (rng.zipf(1.1, 60_000) % (n_symbols + 1)).astype(np.int32)
    windows = np.lib.stride_tricks.sliding_window_view(text, 3)
    keys = windows[: 300 * n_symbols : 3]
    keys = keys[keys.all(axis=1)]
    trie = build_trie(keys, n_symbols, 1 << 22)
    states = trie.match(text)
    key_set = set(map(tuple, keys.tolist()))
    is_key = [tuple(window) in key_set for window in windows.tolist()]
    assert (states != DEAD).tolist() == [*is_key, False, False]
    assert (trie.spell(states[states != DEAD]) == windows[is_key]).all()
    assert states[states != DEAD].min() >= trie.first_accepting
    assert build_trie(keys, n_symbols, trie.base.nbytes + trie.check.nbytes - 1) is None
