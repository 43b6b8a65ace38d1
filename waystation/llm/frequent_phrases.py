"""Exact level-wise counting of frequent phrases using broadcast tries.

Words are counted first, and the corpus is dictionary-encoded as IDs of its frequent words. For each
phrase length, a double-array trie of the candidates is then broadcast. Each task matches all its
positions at once and counts the accepting states, and Spark sums the partial counts.

The same pass generates candidates for the next length. By the Apriori property, a frequent phrase
begins and ends with frequent phrases one word shorter. A self-join of those would pair every word
before "the" with every word after it, so tasks instead count the words that actually follow each
candidate, bucketed into *bands* of a few words. A band's total is an upper bound on the count of
each of its phrases.

Candidates are kept in a DataFrame. If they do not fit in one broadcast, they are partitioned across
several tries, each of which requires one scan of the materialized corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from waystation.llm.arrays import segment_ids_at
from waystation.llm.double_array import DEAD, DoubleArrayTrie, build_trie
from waystation.llm.texts import (
    TextBuffer,
    build_byte_classes,
    make_list_array,
    to_ascii_lowercase,
    map_arrow_partitions,
    iter_row_blocks,
    split,
    iter_chunk_ranges,
)
from waystation.sources.scratch import Materializer, materialize, workspace

# Class 1 bytes are segment delimiters, and class 2 bytes are word characters.
_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[.,;:!?\x0A-\x0D]", rb"[^\x20\x09]")

_WORDS_AT_ONCE = 1 << 19
_ROW_WORDS = 1024
_WORDS_PER_BAND = 4
_SYMBOL_BYTES = 4
_ENTRY_COUNTS_SCHEMA = "entry binary, count long"
_TOTALS_SCHEMA = "key array<int>, band int, count long"


def find_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, broadcast_bytes: int = 64 << 20
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times per language.

    Returns ``lang``, ``phrase`` and ``count``. An extra row per language, with a null phrase, holds
    the total count of its infrequent words. See `waystation.llm.collocations.mine_collocations` for
    how text is split into words and segments.

    The vocabulary and each trie are checked against ``broadcast_bytes`` before being broadcast, and
    each phrase length uses as many tries as its candidates need. If the vocabulary or a
    single-phrase trie exceeds the limit, this falls back to counting n-grams with a shuffle, which
    produces the same rows.
    """
    texts = docs.selectExpr(
        "binary(nvl(lang, 'und')) AS lang", "nvl(text, '') || '.' AS text"
    )
    is_frequent = col("count") >= min_count
    words = materialize(
        _count_windows(texts, 1)
        .groupBy("lang", when(is_frequent, col("phrase")).alias("phrase"))
        .agg(F.sum("count").alias("count"))
    )
    with workspace(docs.sparkSession) as materializer:
        trie_levels = _count_phrases_with_tries(
            texts, words, min_count, max_words, broadcast_bytes, materializer
        )
        levels = [words, *trie_levels]
    while len(levels) < max_words and not levels[-1].dropna().isEmpty():
        levels.append(
            materialize(_count_windows(texts, len(levels) + 1).filter(is_frequent))
        )
    return reduce(DataFrame.unionByName, levels)


def _count_phrases_with_tries(
    texts: DataFrame,
    words: DataFrame,
    min_count: int,
    max_words: int,
    max_bytes: int,
    materializer: Materializer,
) -> Iterator[DataFrame]:
    """Yield frequent phrase counts for each length from two up, while tries fit in ``max_bytes``."""
    vocabulary = _build_vocabulary(words.dropna(), max_bytes)
    if vocabulary is None or max_words < 2:
        return
    with _scoped_broadcast(texts, vocabulary) as broadcast_vocabulary:
        encode = partial(_encode, entries=broadcast_vocabulary, overlap=max_words - 1)
        corpus_df = materializer(map_arrow_partitions(texts, encode, "symbols binary"))
        n_symbols = len(vocabulary)
        candidates_df = texts.sparkSession.range(n_symbols).selectExpr(
            "array(int(id) + 1) AS key"
        )
        for length in range(1, max_words + 1):
            if not (n_candidates := candidates_df.count()):
                yield words.limit(0)
                return
            count_dfs = []
            for keys in _iter_candidate_batches(
                candidates_df, n_candidates, length, max_bytes
            ):
                for trie, n_keys in _build_tries(keys, n_symbols, max_bytes):
                    if trie is None:
                        return
                    is_whole = n_keys == n_candidates
                    count_dfs.append(
                        _aggregate_counts(
                            corpus_df,
                            trie,
                            is_whole,
                            min_count,
                            max_words,
                            materializer,
                        )
                    )
            totals = reduce(DataFrame.union, count_dfs)
            if length > 1:
                decode = partial(
                    _decode_phrases, entries=broadcast_vocabulary, length=length
                )
                decoded_df = map_arrow_partitions(
                    totals.filter("band < 0"), decode, _ENTRY_COUNTS_SCHEMA
                )
                yield materialize(_split_phrase_and_language(decoded_df, length))
            if length < max_words:
                candidates_df = materializer(_generate_longer_candidates(totals))


def _iter_candidate_batches(
    candidates_df: DataFrame, n_candidates: int, length: int, max_bytes: int
) -> Iterator[np.ndarray]:
    """Collect candidate keys to the driver, one sorted batch of up to about ``max_bytes`` at a time."""
    n_batches = -(-n_candidates * length * _SYMBOL_BYTES // max_bytes)
    for batch_index in range(n_batches):
        batch = candidates_df.filter(
            f"pmod(xxhash64(key), {n_batches}) = {batch_index}"
        ).toArrow()
        if len(batch):
            keys = pc.list_flatten(batch["key"]).to_numpy().reshape(-1, length)
            yield keys[np.lexsort(keys.T[::-1])]


def _build_tries(
    keys: np.ndarray, n_symbols: int, max_bytes: int
) -> Iterator[tuple[DoubleArrayTrie | None, int]]:
    """Split keys across tries and yield (trie, key count). The trie is None if one key cannot fit."""
    if (trie := build_trie(keys, n_symbols, max_bytes)) is not None or len(keys) == 1:
        yield trie, len(keys)
    else:
        for half in np.array_split(keys, 2):
            yield from _build_tries(half, n_symbols, max_bytes)


def _aggregate_counts(
    corpus_df: DataFrame,
    trie: DoubleArrayTrie,
    is_whole: bool,
    min_count: int,
    max_words: int,
    materializer: Materializer,
) -> DataFrame:
    """Sum `_count_trie_matches` by ``key`` and ``band``, keeping totals of at least ``min_count``."""
    with _scoped_broadcast(corpus_df, trie) as broadcast_trie:
        count_matches = partial(
            _count_trie_matches,
            shared=broadcast_trie,
            max_words=max_words,
            is_whole=is_whole,
        )
        totals = (
            map_arrow_partitions(
                corpus_df, count_matches, "state int, band int, count long"
            )
            .groupBy("state", "band")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= min_count)
        )
        return materializer(
            map_arrow_partitions(
                totals,
                partial(_decode_state_keys, shared=broadcast_trie),
                _TOTALS_SCHEMA,
            )
        )


@contextmanager
def _scoped_broadcast(table: DataFrame, value: object) -> Iterator[Broadcast]:
    broadcast_var = table.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.unpersist()


def _build_vocabulary(words: DataFrame, max_bytes: int) -> pa.Array | None:
    """Return ``word lang`` entries by language and descending count, or None if empty or too large."""
    entries_df = words.selectExpr("*", "binary(phrase || ' ' || lang) AS entry")
    (n_bytes,) = entries_df.selectExpr("sum(2 * length(entry) + 24)").first()
    if n_bytes is None or n_bytes > max_bytes:
        return None
    table = entries_df.selectExpr("binary(lang) AS lang", "count", "entry").toArrow()
    sort_keys = [("lang", "ascending"), ("count", "descending"), ("entry", "ascending")]
    return table.sort_by(sort_keys)["entry"].combine_chunks().cast(pa.large_binary())


def _count_windows(texts: DataFrame, n_words: int) -> DataFrame:
    """Count all n-grams of ``n_words`` words, pre-aggregating within each task."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _iter_token_chunks(batches, n_words - 1):
            n_windows = len(tokens) - n_words + 1
            shifted = (
                tokens["word"].slice(shift, n_windows) for shift in range(n_words)
            )
            ngrams = _join_with_spaces(*shifted, tokens["lang"][:n_windows]).drop_null()
            entries, counts = ngrams.value_counts().flatten()
            yield pa.record_batch({"entry": entries.cast(pa.binary()), "count": counts})

    counts = map_arrow_partitions(texts, count_ngrams, _ENTRY_COUNTS_SCHEMA)
    return _split_phrase_and_language(
        counts.groupBy("entry").agg(F.sum("count").alias("count")), n_words
    )


def _split_phrase_and_language(counts: DataFrame, n_words: int) -> DataFrame:
    phrase = substring_index(col("entry").cast("string"), " ", n_words)
    return counts.withColumn("phrase", phrase).selectExpr(
        "string(substr(entry, octet_length(phrase) + 2)) AS lang", "phrase", "count"
    )


def _join_with_spaces(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into (``word``, ``lang``) rows. A null word marks the end of a segment."""
    for block in (
        batch[rows] for batch in batches for rows in iter_row_blocks(batch["text"])
    ):
        texts = to_ascii_lowercase(block["text"])
        languages = block["lang"].cast(pa.large_binary())
        for start, end in iter_chunk_ranges(texts.data, _TOKEN_BYTE_CLASSES):
            chunk = TextBuffer(texts.data[start:end], np.array([0, end - start]))
            spans = split(chunk, _TOKEN_BYTE_CLASSES)
            is_word = _TOKEN_BYTE_CLASSES[chunk.data[spans.starts]] == 2
            words = pc.if_else(
                is_word, chunk.slices(spans.starts, spans.ends).to_arrow(), None
            )
            word_languages = languages.take(
                segment_ids_at(texts.offsets, start + spans.starts)
            )
            yield pa.record_batch({"word": words, "lang": word_languages})


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[pa.RecordBatch]:
    """Yield `_tokenize_batches` output in large chunks, each with ``overlap`` lookahead tokens."""
    buffer, n_buffered = [], 0
    for tokens in _tokenize_batches(batches):
        buffer.append(tokens)
        if (n_buffered := n_buffered + len(tokens)) >= _WORDS_AT_ONCE + overlap:
            yield (chunk := pa.concat_batches(buffer))
            buffer = [chunk.slice(len(chunk) - overlap)]
            n_buffered = overlap
    if n_buffered:
        padding = pa.nulls(overlap, pa.large_binary())
        yield pa.concat_batches(
            [*buffer, pa.record_batch({"word": padding, "lang": padding})]
        )


def _encode(
    batches: Iterator[pa.RecordBatch], entries: Broadcast, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Encode tokens as rows of `_ROW_WORDS` symbols plus ``overlap`` lookahead symbols.

    Anything other than a frequent word is encoded as 0.
    """
    for tokens in _iter_token_chunks(batches, overlap):
        word_ids = pc.index_in(
            _join_with_spaces(tokens["word"], tokens["lang"]), entries.value
        )
        symbols = np.pad(word_ids.fill_null(-1).to_numpy() + 1, (0, _ROW_WORDS - 1))
        rows = sliding_window_view(symbols, _ROW_WORDS + overlap)[::_ROW_WORDS].copy()
        # Avoid double counting: phrases that start in the overlap belong to the next chunk.
        n_last_row_tokens = (len(tokens) - overlap - 1) % _ROW_WORDS + 1
        rows[-1] = np.roll(rows[-1], _ROW_WORDS - n_last_row_tokens)
        packed = TextBuffer(
            rows.view(np.uint8).ravel(), np.arange(len(rows) + 1) * rows[0].nbytes
        )
        yield pa.record_batch({"symbols": packed.to_arrow().cast(pa.binary())})


def _count_trie_matches(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_words: int, is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Count matches per accepting ``state``, both in total (``band`` -1) and by next-word band.

    An extension whose suffix is missing from the trie can only be pruned if ``is_whole`` is set,
    meaning that the trie holds all candidates of its length.
    """
    trie = shared.value
    counts = np.zeros(len(trie.base) - trie.first_accepting, np.int64)
    for batch in batches:
        for rows in iter_row_blocks(
            batch["symbols"], size=_WORDS_AT_ONCE * _SYMBOL_BYTES
        ):
            symbols = TextBuffer.of(batch["symbols"][rows]).data.view(np.int32)
            shape = -1, _ROW_WORDS + max_words - 1
            states = trie.match(symbols).reshape(shape)
            prefix_states = states[:, :_ROW_WORDS]
            suffix_states = states[:, 1 : _ROW_WORDS + 1]
            np.add.at(
                counts, prefix_states[prefix_states != DEAD] - trie.first_accepting, 1
            )
            if trie.depth < max_words:
                next_symbols = symbols.reshape(shape)[
                    :, trie.depth : trie.depth + _ROW_WORDS
                ]
                can_extend = (prefix_states != DEAD) & (
                    suffix_states != DEAD if is_whole else next_symbols > 0
                )
                pairs = (
                    prefix_states[can_extend].astype(np.int64) << 32
                    | next_symbols[can_extend] // _WORDS_PER_BAND
                )
                pairs, pair_counts = np.unique(pairs, return_counts=True)
                yield _make_counts_batch(pairs >> 32, pairs & 0xFFFFFFFF, pair_counts)
    matched = np.flatnonzero(counts)
    yield _make_counts_batch(
        matched + trie.first_accepting, np.full(len(matched), -1), counts[matched]
    )


def _make_counts_batch(
    states: np.ndarray, bands: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "state": states.astype(np.int32),
            "band": bands.astype(np.int32),
            "count": counts,
        }
    )


def _decode_state_keys(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = shared.value.spell(batch["state"].to_numpy())
        keys = make_list_array(
            np.arange(len(batch) + 1) * shared.value.depth, symbols.ravel()
        )
        yield pa.record_batch(
            {"key": keys, "band": batch["band"], "count": batch["count"]}
        )


def _generate_longer_candidates(totals: DataFrame) -> DataFrame:
    """Expand frequent bands into candidates one word longer whose prefix and suffix are frequent."""
    band_words_expr = (
        f"sequence(band * {_WORDS_PER_BAND}, (band + 1) * {_WORDS_PER_BAND} - 1)"
    )
    return (
        totals.filter("band >= 0")
        .selectExpr("key AS start", f"explode({band_words_expr}) AS word")
        .selectExpr(
            "concat(start, array(word)) AS key", "slice(key, 2, size(start)) AS ending"
        )
        .join(
            totals.filter("band < 0").selectExpr("key AS ending"), "ending", "left_semi"
        )
        .select("key")
    )


def _decode_phrases(
    batches: Iterator[pa.RecordBatch], entries: Broadcast, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = batch["key"].flatten().to_numpy().reshape(-1, length)
        *leading_entries, last_entry = (
            entries.value.take(column - 1) for column in symbols.T
        )
        words = (
            pc.list_element(pc.split_pattern(entry, " ", max_splits=1), 0)
            for entry in leading_entries
        )
        decoded = _join_with_spaces(*words, last_entry).cast(pa.binary())
        yield pa.record_batch({"entry": decoded, "count": batch["count"]})
