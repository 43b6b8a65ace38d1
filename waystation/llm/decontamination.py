"""Detect and remove benchmark passages in training documents."""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from waystation.llm.arrays import (
    range_coverage_mask,
    lengths_to_offsets,
    segment_ids_at,
    concat_ranges,
    runs,
    window_hashes,
)
from waystation.llm.frames import expand_struct, left_join_lookup
from waystation.llm.spans import SPANS_TYPE, merge_spans, total_length, remove_spans
from waystation.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    Tokens,
    make_list_array,
    to_ascii_lowercase,
    map_blocks,
    make_struct_array,
    split,
    token_hashes,
    unnest,
)
from waystation.sources.scratch import materialize, workspace

_WINDOWS_SCHEMA = "array<struct<width: int, hash: long, words: binary>>"

# Per-window overhead in the broadcast index, excluding the window's words and item id.
_BYTES_PER_WINDOW = 56


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Mark the spans where documents share ``window`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are ASCII-lowercased runs of letters, digits
    and non-ASCII characters. An item shorter than ``window`` words must match in full. Adds
    ``n_words``, ``n_hit`` (the number of words inside any match), the sorted matching ``item_ids``,
    ``hit_words`` and ``removed_spans`` (the matches as word spans and UTF-8 byte spans),
    ``contaminated``, and ``kept_text`` (the text without the matched words and their trailing
    separators).

    The windows are broadcast as a hash index and each hit is verified word by word, so the corpus
    is read once and never shuffled. If the index would exceed ``broadcast_bytes``, it is
    hash-partitioned into shards of that size, with one pass per shard. The result is the same.

    A null or empty text has no words, and such an item matches nothing. An item with a null id
    still matches but is not listed. Texts are scanned in full regardless of length, and each row
    independently, so duplicate rows get the same result. An empty benchmark flags no documents, and
    empty input gives empty output.
    """
    item_windows = map_blocks(
        partial(_extract_benchmark_windows, width=window), _WINDOWS_SCHEMA, "text"
    )
    windows = materialize(benchmark.select("item_id", inline(item_windows)).distinct())
    row_bytes_sql = (
        f"length(words) + nvl(octet_length(string(item_id)), 0) + {_BYTES_PER_WINDOW}"
    )
    n_shards = math.ceil(
        (windows.selectExpr(f"sum({row_bytes_sql})").first()[0] or 1) / broadcast_bytes
    )
    if n_shards == 1:
        marked = expand_struct(docs, _broadcast_window_hits(windows))
    else:
        marked = _mark_in_passes(docs, windows, n_shards)
    return marked.withColumns(
        {
            "item_ids": sort_array(array_compact(array_distinct("item_ids"))),
            "n_hit": total_length(col("hit_words")),
            "contaminated": size("hit_words") > 0,
            "kept_text": remove_spans(col("text"), col("removed_spans")),
        }
    )


def _mark_in_passes(docs: DataFrame, windows: DataFrame, n_shards: int) -> DataFrame:
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    shard_id = pmod(xxhash64("item_id", "words"), n_shards)
    with workspace(docs.sparkSession) as store:
        hit_columns = (
            _broadcast_window_hits(windows.filter(shard_id == i))
            for i in range(n_shards)
        )
        shard_results = [
            store(docs.select(digest.alias("digest"), hits.alias("hits")))
            for hits in hit_columns
        ]
        all_hits = (
            reduce(DataFrame.union, shard_results).select("digest", "hits.*").distinct()
        )
        merged_hits = materialize(
            all_hits.groupBy("digest").agg(
                F.max("n_words").alias("n_words"),
                flatten(collect_list("item_ids")).alias("item_ids"),
                merge_spans(flatten(collect_list("hit_words"))).alias("hit_words"),
                merge_spans(flatten(collect_list("removed_spans"))).alias(
                    "removed_spans"
                ),
            )
        )
    return left_join_lookup(docs, merged_hits, digest=digest)


def _broadcast_window_hits(windows: DataFrame) -> Column:
    """Build a column matching ``text`` against ``windows``, which must be small enough to broadcast."""
    by_window = windows.toArrow().group_by(["hash", "width", "words"])
    entries = by_window.aggregate([("item_id", "list")]).sort_by("hash")
    hashes = entries["hash"].to_numpy()
    # This bitmap prefilter rejects nearly all document windows without a binary search.
    occupied = np.zeros(1 << (16 * len(hashes)).bit_length(), bool)
    occupied[hashes & (len(occupied) - 1)] = True
    broadcast_index = windows.sparkSession.sparkContext.broadcast(
        {
            "widths": np.unique(entries["width"]).tolist(),
            "occupied": occupied,
            "hashes": hashes,
            "words": entries["words"].combine_chunks(),
            "items": entries["item_id_list"].combine_chunks(),
        }
    )
    id_type = windows.schema["item_id"].dataType.simpleString()
    output_schema = f"n_words long, item_ids array<{id_type}>, hit_words {SPANS_TYPE}, removed_spans {SPANS_TYPE}"
    return map_blocks(
        lambda block: _scan_for_contamination(block, broadcast_index.value),
        output_schema,
        "text",
    )


def _extract_benchmark_windows(block: pa.Array, width: int) -> pa.Array:
    texts = to_ascii_lowercase(block)
    words = split(texts, ALPHANUMERIC)
    word_hashes = token_hashes(texts, words)
    n_words = np.diff(words.offsets)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    window_starts = concat_ranges(words.offsets[:-1], n_windows)
    widths = np.repeat(np.minimum(n_words, width), n_windows)
    hashes = np.empty(len(window_starts), np.uint64)
    for window_width in np.unique(widths):
        hashes[widths == window_width] = window_hashes(word_hashes, window_width)[
            window_starts[widths == window_width]
        ]
    window_texts = _join_window_words(texts, words, window_starts, widths)
    windows = make_struct_array(
        width=widths, hash=hashes.view(np.int64), words=window_texts
    )
    return make_list_array(lengths_to_offsets(n_windows), windows)


def _scan_for_contamination(block: pa.Array, index: dict) -> pa.Array:
    texts = to_ascii_lowercase(block)
    words = split(texts, ALPHANUMERIC)
    window_starts, widths, entry_indices = _find_hash_matches(
        token_hashes(texts, words), index
    )
    doc_indices = segment_ids_at(words.offsets, window_starts)
    is_same_text = pc.equal(
        _join_window_words(texts, words, window_starts, widths),
        index["words"].take(entry_indices),
    )
    is_match = is_same_text.to_numpy(zero_copy_only=False) & (
        window_starts + widths <= words.offsets[doc_indices + 1]
    )

    is_hit = range_coverage_mask(
        window_starts[is_match], (window_starts + widths)[is_match], len(words.starts)
    )
    starts, ends = runs(is_hit, words.offsets)
    span_doc_indices = segment_ids_at(words.offsets, starts)
    span_offsets = np.searchsorted(starts, words.offsets)

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        doc_starts = offsets[span_doc_indices]
        return make_list_array(
            span_offsets,
            make_struct_array(start=starts - doc_starts, end=ends - doc_starts),
        )

    doc_indices, entry_indices = np.unique(
        [doc_indices[is_match], entry_indices[is_match]], axis=1
    )
    item_offsets, item_ids = unnest(index["items"].take(entry_indices))
    return make_struct_array(
        n_words=np.diff(words.offsets),
        item_ids=make_list_array(
            item_offsets[np.searchsorted(doc_indices, np.arange(len(block) + 1))],
            item_ids,
        ),
        hit_words=build_spans(starts, ends, words.offsets),
        removed_spans=build_spans(
            words.starts[starts], words.with_gaps(texts).ends[ends - 1], texts.offsets
        ),
    )


def _find_hash_matches(word_hashes: np.ndarray, index: dict) -> np.ndarray:
    """Return the start, width and matching entry of each window whose hash is in the index."""
    matches = [np.empty((3, 0), np.int64)]
    for width in index["widths"]:
        hashes = window_hashes(word_hashes, width).view(np.int64)
        window_starts = np.flatnonzero(
            index["occupied"][hashes & (len(index["occupied"]) - 1)]
        )
        lower_bounds = np.searchsorted(index["hashes"], hashes[window_starts], "left")
        n_matches = (
            np.searchsorted(index["hashes"], hashes[window_starts], "right")
            - lower_bounds
        )
        entry_indices = concat_ranges(lower_bounds, n_matches)
        matches.append(
            [
                np.repeat(window_starts, n_matches),
                np.full(len(entry_indices), width),
                entry_indices,
            ]
        )
    return np.concatenate(matches, axis=1)


def _join_window_words(
    texts: TextBuffer, words: Tokens, first: np.ndarray, widths: np.ndarray
) -> pa.Array:
    """Join the words of each window with spaces."""
    word_indices = concat_ranges(first, widths)
    word_texts = texts.slices(
        words.starts[word_indices], words.ends[word_indices]
    ).to_arrow()
    return pc.binary_join(
        make_list_array(lengths_to_offsets(widths), word_texts.cast(pa.binary())), b" "
    )
