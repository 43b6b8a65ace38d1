"""The structures that tasks build, against their definitions."""

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from waystation.llm.arrays import lengths_to_offsets, stable_argsort
from waystation.llm.fm_index import FMIndex, WaveletTree
from waystation.llm.suffix_array_dedup import TRIGGER_WIDTH, build_suffix_array
from waystation.llm.suffixes import compute_lcp_array, sort_suffixes
from waystation.llm.texts import NON_SPACE, TextBuffer, split, token_hashes

no_deadline_settings = settings(deadline=None, derandomize=True)
sequences_strategy = st.lists(
    st.lists(st.integers(1, 3), max_size=30), min_size=1, max_size=6
)


def flatten_with_offsets(lists):
    symbols = np.array([symbol for each in lists for symbol in each], np.int64)
    return symbols, lengths_to_offsets([len(each) for each in lists])


@no_deadline_settings
@given(st.lists(st.none() | st.text("aé\x00 \n", max_size=40), min_size=1))
def test_words_and_their_hashes(strings):
    texts = TextBuffer.of(pa.array(["skipped", *strings])[1:])
    words = split(texts, NON_SPACE)
    expected = [(text or "").encode().split() for text in strings]
    spelled = texts.slices(words.starts, words.ends).to_arrow().to_pylist()
    assert spelled == sum(expected, [])
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    hashes = token_hashes(texts, words).tolist()
    assert len(set(spelled)) == len(set(hashes)) == len(set(zip(spelled, hashes)))


def test_keys_too_large_to_pack_are_sorted_alike():
    assert stable_argsort(np.array([2**62, 5, 2**62, 0])).tolist() == [3, 1, 0, 2]


@no_deadline_settings
@given(sequences_strategy)
def test_suffixes_are_sorted_and_ranked(lists):
    suffixes = [each[start:] for each in lists for start in range(len(each))]
    order, ranks = sort_suffixes(*flatten_with_offsets(lists))
    assert order.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert ranks.tolist() == [sorted(suffixes).index(suffix) for suffix in suffixes]


@no_deadline_settings
@given(
    st.integers(0, 99),
    st.lists(st.tuples(st.integers(0, 200), st.integers(0, 3)), max_size=9),
)
def test_prefix_free_parsing_gives_the_suffix_array(seed, copies):
    passage = np.random.default_rng(seed).integers(1, 5, 200).tolist()
    padding = [0] * TRIGGER_WIDTH
    body = [symbol for start, odd in copies for symbol in (*passage[start:], odd)]
    text = [*padding, 256, *body, *padding]
    order = build_suffix_array(np.array(text, np.uint16))
    assert order.tolist() == sorted(
        range(len(text) - TRIGGER_WIDTH), key=lambda at: text[at:]
    )

    cut = [text[at : text.index(0, at)] for at in order]
    shared = [len(os.path.commonprefix(pair)[:40]) for pair in zip([[], *cut], cut)]
    assert compute_lcp_array(np.array(text), order, 40).tolist() == shared


@no_deadline_settings
@given(
    sequences_strategy,
    st.lists(st.lists(st.integers(1, 5), max_size=20)),
    st.integers(1, 8),
)
def test_matching_statistics(indexed, others, depth):
    streamed = indexed + others

    def longest(pattern, age):
        found = (
            length
            for length in range(min(len(pattern), depth) + 1)
            if any(bytes(pattern[:length]) in bytes(each) for each in indexed[:age])
        )
        return max(found, default=0)

    index = FMIndex(*flatten_with_offsets(indexed), np.arange(len(indexed)), depth)
    assert index.matching_statistics(
        *flatten_with_offsets(streamed), np.arange(len(streamed))
    ).tolist() == [
        longest(each[at:], age)
        for age, each in enumerate(streamed)
        for at in range(len(each))
    ]


def test_a_wavelet_tree_is_about_as_small_as_the_entropy():
    words = np.random.default_rng(0).zipf(1.3, 50_000) % 20_000
    shares = np.unique(words, return_counts=True)[1] / len(words)
    entropy = -(shares * np.log2(shares)).sum()
    assert WaveletTree(words).n_bits / len(words) < entropy + 2 < np.log2(len(shares))
