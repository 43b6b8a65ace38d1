"""Toxic span tagging with a conditional random field (CRF), and document toxicity scoring."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from waystation.llm.arrays import (
    split_ranges,
    range_coverage_mask,
    segment_ids,
    segment_ids_at,
    runs,
)
from waystation.llm.crf import (
    FEATURES_PER_WORD,
    CRFTagger,
    iter_chunk_features,
    chunked_marginals,
    fit_tagger,
    pairwise_marginals,
    extract_word_features,
)
from waystation.llm.frames import expand_struct
from waystation.llm.spans import SPANS_TYPE
from waystation.llm.texts import (
    ALPHANUMERIC,
    BLOCK_BYTES,
    TextBuffer,
    Tokens,
    make_list_array,
    to_ascii_lowercase,
    map_blocks,
    make_struct_array,
    split,
    iter_chunk_ranges,
    token_hashes,
    unnest,
)
from waystation.llm.training import (
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
    platt_targets,
)
from waystation.sources.scratch import workspace

_SNIPPET_WORDS = 24
_PASSAGE_WORDS = 100
# Relative sampling weight of training snippets that contain a toxic word.
_TOXIC_SNIPPET_WEIGHT = 10
# Minimum log-likelihood ratio for a word to be associated with toxic documents.
_MIN_EVIDENCE = 5.0


class ToxicityModel(NamedTuple):
    tagger: CRFTagger
    # Logistic weights that map the marginals of a document's most toxic passage to its score.
    calibration: np.ndarray


class _TaggingResult(NamedTuple):
    """Per-text word count, expected toxic word counts (total and peak passage) and toxic spans."""

    n_words: np.ndarray
    total: np.ndarray
    peak: np.ndarray
    spans: pa.Array


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_snippets: int = 40_000,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents with document-level labels.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for toxic documents. `infer_toxic_spans`
    derives word-level labels from these for `fit_span_tagger`. Unless both classes are present,
    every text scores close to 0.
    """
    with workspace(docs.sparkSession) as materializer:
        examples = materializer(sample_labelled_texts(docs, labels, max_examples))
        tagger = fit_span_tagger(
            materializer(infer_toxic_spans(examples)), max_snippets
        )
        return calibrate(tagger, examples)


def infer_toxic_spans(examples: DataFrame) -> DataFrame:
    """Add ``toxic_spans`` to examples that have a unique ``key``, a ``text`` and a ``label``.

    A word is a candidate if it occurs mostly in toxic documents, and more often than expected by
    chance. The strongest candidates of each toxic document are selected and then tagged in all
    toxic documents. Words that merely co-occur with them, as in duplicated documents, are excluded.
    """
    hashes = map_blocks(_hash_words, "array<long>", "text")
    words = examples.select(
        "key", "label", explode(array_distinct(hashes)).alias("word")
    )
    prior_expr = (
        "(nvl(sum(label * length(text)), 0) + 1) / (nvl(sum(length(text)), 0) + 2)"
    )
    prior = examples.selectExpr(prior_expr).first()[0]
    n_toxic, n_docs = F.sum("label"), count("*")
    evidence = _log_likelihood_ratio(n_toxic, n_docs * prior) + _log_likelihood_ratio(
        n_docs - n_toxic, n_docs * (1 - prior)
    )
    candidates = (
        words.groupBy("word")
        .agg(evidence.alias("evidence"), (n_toxic / n_docs).alias("purity"))
        .filter(f"evidence >= {_MIN_EVIDENCE} AND purity >= {(1 + prior) / 2}")
    )
    is_selected = 2 * col("evidence") >= F.max("evidence").over(
        Window.partitionBy("key")
    )
    toxic_words = (
        words.filter("label = 1")
        .join(candidates, "word")
        .withColumn("named_here", is_selected)
        .withColumn("named", F.max("named_here").over(Window.partitionBy("word")))
        .filter("named")
        .groupBy("key")
        .agg(collect_list("word").alias("offending"))
    )
    spans = map_blocks(_find_toxic_word_spans, SPANS_TYPE, "text", "offending")
    joined = examples.join(toxic_words, "key", "left")
    return joined.withColumn("toxic_spans", spans).drop("offending")


def fit_span_tagger(examples: DataFrame, max_snippets: int = 40_000) -> CRFTagger:
    """Fit the CRF on ``text`` annotated with ``toxic_spans`` (character offsets).

    Texts are split into 24-word snippets. At most ``max_snippets`` are collected for training,
    with sampling weighted towards those that contain a toxic word.
    """
    schema = "array<struct<features: array<int>, tags: array<tinyint>>>"
    snippets = examples.select(
        inline(map_blocks(_split_into_snippets, schema, "text", "toxic_spans"))
    )
    sample_hash = shiftrightunsigned(xxhash64("features", "tags"), 1)
    weight = when(array_max("tags") == 1, _TOXIC_SNIPPET_WEIGHT).otherwise(1)
    sample = (
        snippets.withColumn("draw", sample_hash / weight)
        .orderBy("draw")
        .limit(max_snippets)
    )
    features, tags, _ = (column.combine_chunks() for column in sample.toArrow().columns)
    offsets, tags = unnest(tags)
    word_features = features.flatten().to_numpy().reshape(-1, FEATURES_PER_WORD)
    return fit_tagger(word_features.T, tags.to_numpy(), offsets)


def calibrate(tagger: CRFTagger, examples: DataFrame) -> ToxicityModel:
    """Calibrate document scores on a bounded set of examples with ``text`` and ``label``."""
    weights_bc = _broadcast_weights(examples, tagger)

    def compute_peaks(block: pa.Array) -> pa.Array:
        return pa.array(_tag_block(block, weights_bc.value, tagger.transitions).peak)

    labelled_peaks = examples.select(
        "label", map_blocks(compute_peaks, "double", "text")
    ).toArrow()
    labels, peak = (column.to_numpy() for column in labelled_peaks.columns)
    if labels.sum() in (0, len(labels)):
        return ToxicityModel(tagger, np.array([-20.0, 0]))
    calibration = fit_logistic(_calibration_features(peak), platt_targets(labels))
    return ToxicityModel(tagger, calibration.round(6))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if score >= threshold), ``toxic_words`` and ``toxic_spans``.

    ``toxic_words`` is the sum of the word marginals. ``toxic_spans`` holds the character offsets of
    runs of words with marginals of at least 0.5. The score is based on the maximum sum over a
    100-word sliding window, so surrounding clean text cannot dilute a toxic passage.

    The result depends only on the full text, so identical texts get the same score. Null texts and
    texts without words score 0 and have no spans. Very long texts are tagged in chunks, with the
    same result. Empty input produces empty output.
    """
    weights_bc = _broadcast_weights(docs, model.tagger)
    transitions = model.tagger.transitions
    score_fn = partial(
        _score_block, transitions=transitions, calibration=model.calibration
    )
    schema = f"score double, toxic_words double, toxic_spans {SPANS_TYPE}"
    scored = expand_struct(
        docs,
        map_blocks(lambda block: score_fn(block, weights_bc.value), schema, "text"),
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    return observed * log(greatest(observed, lit(1)) / expected)


def _broadcast_weights(docs: DataFrame, tagger: CRFTagger):
    """Broadcast the tagger's fixed-size weight table."""
    return docs.sparkSession.sparkContext.broadcast(tagger.weight_table())


def _tokenize_block(block: pa.Array) -> tuple[TextBuffer, Tokens]:
    texts = to_ascii_lowercase(block)
    return texts, split(texts, ALPHANUMERIC)


def _char_offsets(texts: TextBuffer) -> np.ndarray:
    """Return the byte offset of each UTF-8 character."""
    return np.flatnonzero(texts.data & 0xC0 != 0x80)


def _flags_to_spans(texts: TextBuffer, words: Tokens, is_toxic: np.ndarray) -> pa.Array:
    """Convert runs of flagged words to character spans for each text."""
    run_starts, run_ends = runs(is_toxic, words.offsets)
    text_starts = texts.offsets[segment_ids_at(words.offsets, run_starts)]
    byte_offsets = [text_starts, words.starts[run_starts], words.ends[run_ends - 1]]
    text_starts, starts, ends = np.searchsorted(_char_offsets(texts), byte_offsets)
    spans = make_struct_array(start=starts - text_starts, end=ends - text_starts)
    return make_list_array(np.searchsorted(run_starts, words.offsets), spans)


def _hash_words(block: pa.Array) -> pa.Array:
    texts, words = _tokenize_block(block)
    return make_list_array(words.offsets, token_hashes(texts, words).view(np.int64))


def _find_toxic_word_spans(block: pa.Array, offending: pa.Array) -> pa.Array:
    texts, words = _tokenize_block(block)
    offsets, toxic_hashes = unnest(offending)
    word_keys = token_hashes(texts, words).view(np.int64) + segment_ids(words.offsets)
    return _flags_to_spans(
        texts, words, np.isin(word_keys, toxic_hashes.to_numpy() + segment_ids(offsets))
    )


def _split_into_snippets(block: pa.Array, toxic_spans: pa.Array) -> pa.Array:
    texts, words = _tokenize_block(block)
    char_offsets = np.append(_char_offsets(texts), len(texts.data))
    offsets, spans = unnest(toxic_spans)
    text_starts, text_ends = np.searchsorted(
        char_offsets, texts.offsets[segment_ids(offsets) + [[0], [1]]]
    )
    starts, ends = (
        char_offsets[
            (text_starts + field.fill_null(0).to_numpy()).clip(text_starts, text_ends)
        ]
        for field in spans.flatten()
    )
    first_word = np.searchsorted(words.ends, starts, "right")
    end_word = np.searchsorted(words.starts, ends)
    tags = range_coverage_mask(
        first_word[starts < ends], end_word[starts < ends], len(words.starts)
    ).astype(np.int8)
    features = extract_word_features(texts, words)
    _, snippet_starts, _ = split_ranges(
        words.offsets[:-1], np.diff(words.offsets), _SNIPPET_WORDS
    )
    boundaries = np.append(snippet_starts, len(tags))
    snippets = make_struct_array(
        features=make_list_array(boundaries * len(features), features.T.ravel()),
        tags=make_list_array(boundaries, tags),
    )
    return make_list_array(np.searchsorted(snippet_starts, words.offsets), snippets)


def _tag_block(
    block: pa.Array,
    weight_table: np.ndarray,
    transitions: np.ndarray,
    chunk_bytes: int = BLOCK_BYTES,
) -> _TaggingResult:
    def score_words(features: np.ndarray) -> np.ndarray:
        return weight_table.take(features).sum(axis=0, dtype=np.float64)

    if len(block) == 1 and len(text := TextBuffer.of(block).data) > chunk_bytes:
        features = iter_chunk_features(_tokenize_in_chunks(text, chunk_bytes))
        marginals = chunked_marginals(list(map(score_words, features)), transitions)
        return _merge_chunk_results(_tokenize_in_chunks(text, chunk_bytes), marginals)
    texts, words = _tokenize_block(block)
    pair_marginals = pairwise_marginals(
        score_words(extract_word_features(texts, words)), words.offsets, transitions
    )
    marginals = pair_marginals[:, 1].sum(axis=0)
    spans = _flags_to_spans(texts, words, marginals >= 0.5)
    return _TaggingResult(
        np.diff(words.offsets), *_sum_marginals(marginals, words.offsets), spans
    )


def _tokenize_in_chunks(
    text: np.ndarray, chunk_bytes: int
) -> Iterator[tuple[TextBuffer, Tokens]]:
    """Tokenize a single text in chunks, without splitting words."""
    for start, end in iter_chunk_ranges(text, ALPHANUMERIC, chunk_bytes):
        chunk = TextBuffer(text[start:end], np.array([0, end - start]))
        yield _tokenize_block(chunk.to_arrow().view(pa.large_string()))


def _merge_chunk_results(
    chunks: Iterator[tuple[TextBuffer, Tokens]], marginals: np.ndarray
) -> _TaggingResult:
    """Build a single text's tagging result from its chunks and the marginals of all its words."""
    run_starts, run_ends = runs(marginals >= 0.5, np.array([0, len(marginals)]))
    starts = []
    ends = []
    peak = np.zeros(1)
    n_words = 0
    n_chars = 0
    for texts, words in chunks:
        char_offsets = _char_offsets(texts)
        end_word = n_words + len(words.starts)
        for output, word_indices, byte_offsets in (
            (starts, run_starts, words.starts),
            (ends, run_ends - 1, words.ends),
        ):
            local_indices = (
                word_indices[slice(*np.searchsorted(word_indices, [n_words, end_word]))]
                - n_words
            )
            output.append(
                n_chars + np.searchsorted(char_offsets, byte_offsets[local_indices])
            )
        passage_marginals = marginals[n_words : end_word + _PASSAGE_WORDS]
        peak = np.maximum(
            peak,
            _sum_marginals(passage_marginals, np.array([0, len(passage_marginals)]))[1],
        )
        n_words = end_word
        n_chars = n_chars + len(char_offsets)
    spans = make_struct_array(start=np.concatenate(starts), end=np.concatenate(ends))
    total = marginals.sum(keepdims=True)
    return _TaggingResult(
        np.array([n_words]),
        total,
        peak,
        make_list_array(np.array([0, len(spans)]), spans),
    )


def _sum_marginals(
    marginals: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected toxic word count of each text and of its most toxic passage."""
    doc_indices = segment_ids(offsets)
    prefix_sums = np.append(0, np.cumsum(marginals))
    passage_ends = np.minimum(
        np.arange(len(doc_indices)) + _PASSAGE_WORDS, offsets[1:][doc_indices]
    )
    peak = np.zeros(len(offsets) - 1)
    np.maximum.at(peak, doc_indices, prefix_sums[passage_ends] - prefix_sums[:-1])
    return np.diff(prefix_sums[offsets]), peak


def _calibration_features(peak: np.ndarray) -> np.ndarray:
    return np.column_stack((np.ones(len(peak)), np.sqrt(peak)))


def _score_block(
    block: pa.Array,
    weight_table: np.ndarray,
    transitions: np.ndarray,
    calibration: np.ndarray,
) -> pa.Array:
    result = _tag_block(block, weight_table, transitions)
    # Round because floating-point error in the prefix sums depends on a text's position in the block.
    return make_struct_array(
        score=sigmoid(_calibration_features(result.peak) @ calibration).round(6)
        * (result.n_words > 0),
        toxic_words=result.total.round(6),
        toxic_spans=result.spans,
    )
