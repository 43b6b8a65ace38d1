"""Cross-document substring deduplication using one FM-index per shard."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from waystation.llm.arrays import (
    changes,
    split_ranges,
    lengths_to_offsets,
    concat_ranges,
    window_counts,
)
from waystation.llm.fm_index import FMIndex
from waystation.llm.frames import evaluate_once
from waystation.llm.repeats import RepeatSearch, add_repeated_spans
from waystation.llm.spans import remove_spans
from waystation.llm.texts import NON_SPACE, TextBuffer, Tokens, split, token_hashes

# Passages are split into overlapping lanes of this many windows, which are queried in lockstep.
_WINDOWS_PER_LANE = 48

# Decodes any byte sequence to one character per byte.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_words: int = 1 << 18
) -> DataFrame:
    """Remove sequences of at least ``min_words`` words also found in a document with a smaller id.

    Words are whitespace-delimited and compared byte for byte. All matches are computed against the
    original input. Adds ``removed_spans`` (UTF-8 byte offsets) and ``kept_text``. Words are removed
    together with their trailing whitespace, and all other formatting is preserved.

    `waystation.llm.repeats` co-locates candidate passages in shards of about ``shard_words`` words.
    They are queried against the shard's FM-index, and intervals whose matching statistics reach
    ``min_words`` are removed. The result is exact for any shard size.

    Null or empty texts and rows with a null id are unchanged. Long texts are processed in
    overlapping chunks of a quarter shard. Rows with the same id are never deduplicated against each
    other, so duplicate rows get the same result. Among identical texts, the one with the smallest
    id is kept. Empty input produces empty output.
    """
    search = RepeatSearch(
        width=min_words,
        anchor_width=max(1, min_words // 2),
        within_documents=False,
        shard_tokens=shard_words,
        in_pieces=partial(
            _split_into_chunks, width=min_words, n_windows=shard_words // 4
        ),
        split=partial(split, classes=NON_SPACE),
        values=token_hashes,
        find=partial(_match_earlier_documents, width=min_words),
    )
    annotated = add_repeated_spans(docs, search)
    return annotated.withColumn(
        "kept_text", remove_spans(col("text"), col("removed_spans"))
    )


def _split_into_chunks(texts: DataFrame, width: int, n_windows: int) -> DataFrame:
    """Split long texts into chunks of ``n_windows`` words plus ``width - 1`` words of overlap."""

    def build_words_regex(n: int) -> str:
        return rf"\G\s*+(?:\S++\s*+){{1,{n}}}+"

    def build_chunks(segments: Column) -> Column:
        def append_overlap(segment: Column, i: Column) -> Column:
            overlap = regexp_extract(
                get(segments, i + 1), build_words_regex(width - 1), 0
            )
            return encode(
                concat_ws("", segment, overlap) if width > 1 else segment,
                _SINGLE_BYTE_CHARSET,
            )

        offsets = aggregate(
            segments,
            array(lit(0)),
            lambda acc, segment: array_append(
                acc, element_at(acc, -1) + length(segment)
            ),
        )
        return zip_with(
            F.slice(offsets, 1, size(segments)),
            transform(segments, append_overlap),
            make_chunk,
        )

    def make_chunk(start: Column, content: Column) -> Column:
        return struct(start.alias("start"), content.alias("content"))

    segments = regexp_extract_all(
        decode("content", _SINGLE_BYTE_CHARSET), lit(build_words_regex(n_windows)), 0
    )
    single_chunk = array(make_chunk(lit(0), col("content")))
    chunks = when(
        length("content") > 8 * n_windows, evaluate_once(segments, build_chunks)
    ).otherwise(single_chunk)
    return texts.select(*texts.drop("start", "content").columns, inline(chunks))


def _match_earlier_documents(
    texts: TextBuffer, words: Tokens, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Flag each word that starts a ``width``-word sequence found in an earlier document."""
    word_strings = texts.slices(words.starts, words.ends).to_arrow()
    symbols = word_strings.dictionary_encode().indices.to_numpy() + 1
    doc_ranks = np.cumsum(changes(doc_ids))
    lengths = np.diff(words.offsets)
    # Index only the first occurrence of each passage, since later copies are redundant.
    _, unique_idx = np.unique(
        texts.to_arrow().dictionary_encode().indices, return_index=True
    )
    index = FMIndex(
        symbols[concat_ranges(words.offsets[unique_idx], lengths[unique_idx])],
        lengths_to_offsets(lengths[unique_idx]),
        doc_ranks[unique_idx],
        depth=width,
    )
    n_windows = window_counts(words.offsets, width)
    passage_idx, lane_starts, n_windows = split_ranges(
        words.offsets[:-1], n_windows, _WINDOWS_PER_LANE
    )
    lane_lengths = n_windows + width - 1
    query_positions = concat_ranges(lane_starts, lane_lengths)
    match_lengths = index.matching_statistics(
        symbols[query_positions],
        lengths_to_offsets(lane_lengths),
        doc_ranks[passage_idx],
    )
    is_repeat = np.zeros(len(symbols), bool)
    is_repeat[query_positions[match_lengths >= width]] = True
    return is_repeat
