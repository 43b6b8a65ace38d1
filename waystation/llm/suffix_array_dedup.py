"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

The construction follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, make_valid_utf8

from waystation.llm.arrays import concat_ranges, stable_argsort
from waystation.llm.repeats import RepeatSearch, add_repeated_spans
from waystation.llm.spans import remove_spans
from waystation.llm.suffixes import compute_lcp_array, sort_suffixes
from waystation.llm.texts import TextBuffer, Tokens

TRIGGER_WIDTH = 6

# One in 32 windows hashes below the threshold, so the expected phrase length is about 32.
_TRIGGER_HASH_THRESHOLD = 2**32 // 32
_HASH_BASE = np.uint32(0x9E3779B1)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that also occur earlier in the corpus.

    Occurrences are ordered by document id, then start offset. Matches may overlap, never cross
    documents and are all computed on the original input. Adds ``removed_spans`` (UTF-8 byte
    offsets), the exact ``kept_bytes``, and ``kept_text``, in which partially removed characters
    are replaced with U+FFFD.

    `waystation.llm.repeats` colocates candidate passages in shards of about ``shard_bytes``
    bytes, so each shard is highly repetitive. Duplicates are adjacent in the shard's suffix array,
    and only the first occurrence is kept. The result is exact for any shard size.

    Rows with a null or empty text, or a null id, are unchanged. Long texts are processed in
    overlapping chunks of half a shard. Duplicate rows count as one document and get the same
    result. Different texts with the same id are ordered by hash, and among identical texts the one
    with the smallest id is kept. Empty input produces empty output.
    """
    search = RepeatSearch(
        width=min_bytes,
        anchor_width=max(1, min_bytes // 3 - 1),
        within_documents=True,
        shard_tokens=shard_bytes,
        in_pieces=partial(
            _split_into_chunks, width=min_bytes, n_windows=shard_bytes // 2
        ),
        split=_tokenize_bytes,
        values=lambda texts, tokens: texts.data,
        find=lambda texts, tokens, doc_ids: _flag_later_occurrences(texts, min_bytes),
    )
    kept_bytes = remove_spans(col("text"), col("removed_spans")).cast("binary")
    deduplicated = add_repeated_spans(docs, search).withColumn("kept_bytes", kept_bytes)
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of 16-bit symbols padded with `TRIGGER_WIDTH` zeros at both ends.

    A phrase spans one trigger through the next, so phrase suffixes longer than a trigger are
    prefix-free. Text suffixes can therefore be ordered by their phrase suffix, with ties broken by
    the parse suffix starting at the next phrase. Only the distinct phrases and the parse are
    suffix-sorted. The trailing zeros are excluded from the result.
    """
    triggers = _find_triggers(text)
    phrases = TextBuffer(text, np.array([0, len(text)])).slices(
        triggers[:-1], triggers[1:] + TRIGGER_WIDTH
    )
    parse = (
        TextBuffer(phrases.data.view(np.uint8), 2 * phrases.offsets)
        .to_arrow()
        .dictionary_encode()
    )
    dictionary = TextBuffer.of(parse.dictionary)
    entry_offsets = dictionary.offsets[parse.indices.to_numpy()] // 2

    _, dictionary_ranks = sort_suffixes(
        dictionary.data.view(np.uint16), dictionary.offsets // 2
    )
    _, parse_ranks = sort_suffixes(
        dictionary_ranks[entry_offsets], np.array([0, len(entry_offsets)])
    )

    n_suffixes = np.diff(triggers)
    phrase_suffix_ranks = dictionary_ranks[concat_ranges(entry_offsets, n_suffixes)]
    parse_suffix_ranks = np.repeat(np.append(parse_ranks[1:] + 1, 0), n_suffixes)
    return stable_argsort(
        phrase_suffix_ranks * (len(entry_offsets) + 1) + parse_suffix_ranks
    )


def _find_triggers(text: np.ndarray) -> np.ndarray:
    """Find windows with a Karp-Rabin hash below the threshold. All-zero windows always qualify."""
    hashes = np.zeros(len(text) - TRIGGER_WIDTH + 1, np.uint32)
    for shift in range(TRIGGER_WIDTH):
        hashes += text[shift : shift + len(hashes)]
        hashes *= _HASH_BASE
    return np.flatnonzero(hashes < _TRIGGER_HASH_THRESHOLD)


def _flag_later_occurrences(texts: TextBuffer, width: int) -> np.ndarray:
    """Flag the start of each ``width``-byte window that duplicates an earlier window."""
    text = np.insert(
        texts.data.astype(np.uint16) + 1, np.repeat(texts.offsets, TRIGGER_WIDTH), 0
    )
    suffix_array = build_suffix_array(text)
    group_starts = np.flatnonzero(compute_lcp_array(text, suffix_array, width) < width)
    is_duplicate = np.ones(len(text), bool)
    is_duplicate[np.minimum.reduceat(suffix_array, group_starts)] = False
    return is_duplicate[text != 0]


def _split_into_chunks(texts: DataFrame, width: int, n_windows: int) -> DataFrame:
    starts_expr = (
        f"explode(sequence(0, greatest(length(content) - {width}, 0), {n_windows}))"
    )
    chunk_expr = f"substring(content, start + 1, {n_windows + width - 1})"
    return texts.withColumn("start", expr(starts_expr)).withColumn(
        "content", expr(chunk_expr)
    )


def _tokenize_bytes(texts: TextBuffer) -> Tokens:
    boundaries = np.arange(len(texts.data) + 1)
    return Tokens(boundaries[:-1], boundaries[1:], texts.offsets)
