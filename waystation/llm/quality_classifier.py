"""Document quality scoring with random-indexing word vectors and a two-layer MLP."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waystation.llm.arrays import segment_ids
from waystation.llm.texts import (
    TextBuffer,
    build_byte_classes,
    make_list_array,
    map_blocks,
    map_arrow_partitions,
    iter_row_blocks,
    split,
    token_hashes,
)
from waystation.llm.training import (
    optimize_adam,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
    platt_targets,
)

# Case and punctuation are strong quality signals, so preserve case and tokenize punctuation runs.
_WORD_AND_PUNCTUATION_CLASSES = build_byte_classes(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)

_INDEX_NONZERO_ENTRIES = 4
_POOLING_BATCH_SIZE = 4096
# Number of following words each word is compared with, to detect repetitive text.
_NUM_LAGS = 2
_WEIGHT_DECAY = 1e-3


class MLPClassifier(NamedTuple):
    """Single-hidden-layer MLP over standardised features, with temperature-scaled logits."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self.centre) / self.scale
        hidden = np.tanh(inputs @ self.hidden_weights + self.hidden_bias)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[-1] / self.temperature)


class QualityModel(NamedTuple):
    word_vectors: np.ndarray
    network: MLPClassifier


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, n_hidden: int = 32
) -> QualityModel:
    """Build word vectors from all documents and train the MLP on a labelled sample.

    ``labels`` has columns ``doc_id`` and ``label`` (1 for high quality). Only the pooled features
    of at most ``max_examples`` documents are collected to the driver, and 20% of them are held out
    for temperature calibration. Unless both classes are present, the model predicts the smoothed
    positive rate, which is 0.5 if there are no examples.
    """
    vectors = build_random_index(docs)
    n_features = _pool_features(pa.array([""]), vectors).shape[1]

    def extract_features(block: pa.Array) -> pa.Array:
        return make_list_array(
            np.arange(len(block) + 1) * n_features,
            _pool_features(block, vectors).ravel(),
        )

    features_col = map_blocks(extract_features, "array<double>", "text").alias(
        "features"
    )
    sample = sample_labelled_texts(docs, labels, max_examples)
    examples = sample.select("key", "label", features_col).toArrow().sort_by("key")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return QualityModel(
        vectors, fit_mlp(feature_matrix, examples["label"].to_numpy(), n_hidden)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so identical texts get identical scores. Null or blank
    texts score 0, and long texts are pooled in chunks. Empty input produces empty output.
    """
    scored = docs.withColumn(
        "score", map_blocks(partial(_score_block, model=model), "double", "text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def build_random_index(
    docs: DataFrame, n_buckets: int = 1 << 15, n_dimensions: int = 48
) -> np.ndarray:
    """Build one vector per word hash bucket, so words with similar contexts get similar vectors.

    Each bucket has two sparse random index vectors, for left and right context. A word's vector is
    the sum of its neighbours' index vectors across the corpus. Tasks accumulate fixed-size tables
    of integer sums, so the result is independent of partitioning. Each output row holds the unit
    vector plus an extra column for its scaled log norm, which reflects word frequency.
    """
    sum_cols = [f"sum_{dimension}" for dimension in range(n_dimensions)]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            batch["text"][rows]
            for batch in batches
            for rows in iter_row_blocks(batch["text"])
        )
        sums = _sum_context_vectors(texts, n_buckets, n_dimensions)
        seen_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [seen_buckets, *sums[seen_buckets].T], ["bucket", *sum_cols]
        )

    schema = ", ".join(f"{name} long" for name in ["bucket", *sum_cols])
    partial_sums = map_arrow_partitions(docs.select("text"), sum_contexts, schema)
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
    )
    contexts = np.column_stack([totals[name].to_numpy() for name in sum_cols])
    log_norms = np.log1p(np.linalg.norm(contexts, axis=1))
    # Subtract the mean direction: all words co-occur with the most frequent ones, so it has no signal.
    directions = _l2_normalize(
        _l2_normalize(contexts)
        - _l2_normalize(contexts).sum(axis=0) / max(len(contexts), 1)
    )
    vectors = np.zeros((n_buckets, n_dimensions + 1), np.float32)
    seen_buckets = totals["bucket"].to_numpy()
    vectors[seen_buckets] = np.column_stack(
        (directions, log_norms / log_norms.max(initial=1) / 3)
    )
    return vectors


def fit_mlp(features: np.ndarray, labels: np.ndarray, n_hidden: int) -> MLPClassifier:
    """Train the weights on 80% of the examples and calibrate the temperature on the rest."""
    n_features = features.shape[1]
    rng = np.random.default_rng(0)
    n_positive = labels.sum()
    network = MLPClassifier(
        centre=np.zeros(n_features),
        scale=np.ones(n_features),
        hidden_weights=rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        hidden_bias=np.zeros(n_hidden),
        output_weights=np.zeros(n_hidden),
        output_bias=np.log([(n_positive + 1) / (len(labels) - n_positive + 1)]),
    )
    if n_positive in (0, len(labels)):
        return network
    network = network._replace(
        centre=features.mean(axis=0), scale=features.std(axis=0) + 1e-3
    )
    calibration_mask = np.arange(len(labels)) % 5 == 4
    train_indices = np.flatnonzero(~calibration_mask)

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.choice(train_indices, 256)
        inputs, hidden, logits = network.layers(features[batch])
        error = (sigmoid(logits) - labels[batch]) / len(batch)
        hidden_error = np.outer(error, network.output_weights) * (1 - hidden**2)
        return [
            inputs.T @ hidden_error + _WEIGHT_DECAY * network.hidden_weights,
            hidden_error.sum(axis=0),
            hidden.T @ error + _WEIGHT_DECAY * network.output_weights,
            error.sum(keepdims=True),
        ]

    weights = network.hidden_weights, network.hidden_bias, network.output_weights
    optimize_adam(
        [*weights, network.output_bias], compute_gradients, n_steps=1500, rate=0.01
    )
    if not calibration_mask.any():
        return network
    logits = network.layers(features[calibration_mask])[-1]
    (inverse_temperature,) = fit_logistic(
        logits[:, None], platt_targets(labels[calibration_mask])
    )
    return network._replace(temperature=1 / np.clip(inverse_temperature, 0.05, 20))


def _hash_words_to_buckets(
    block: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash bucket and the per-text word offsets."""
    texts = TextBuffer.of(block)
    words = split(texts, _WORD_AND_PUNCTUATION_CLASSES)
    return (token_hashes(texts, words) % n_buckets).view(np.int64), words.offsets


def _sum_context_vectors(
    blocks: Iterator[pa.Array], n_buckets: int, n_dimensions: int
) -> np.ndarray:
    shape = (2, _INDEX_NONZERO_ENTRIES, n_buckets)
    index_entries = np.random.default_rng(0).integers(
        n_dimensions, size=shape, dtype=np.int16
    )
    sums = np.zeros(n_buckets * n_dimensions, np.int64)
    for block in blocks:
        buckets, offsets = _hash_words_to_buckets(block, n_buckets)
        bigram_starts = np.flatnonzero(np.diff(segment_ids(offsets)) == 0)
        bigrams = buckets[bigram_starts], buckets[bigram_starts + 1]
        for word, neighbour, side_entries in zip(
            bigrams, reversed(bigrams), index_entries
        ):
            row_offsets = word * n_dimensions
            for entry, dimensions in enumerate(side_entries):
                np.add.at(sums, row_offsets + dimensions[neighbour], (-1) ** entry)
    return sums.reshape(n_buckets, n_dimensions)


def _pool_features(block: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute each text's mean word vector, its norm, lagged similarities and log word count."""
    buckets, offsets = _hash_words_to_buckets(block, len(vectors))
    sums = np.zeros((len(block), vectors.shape[1]))
    similarity = np.zeros((len(block), _NUM_LAGS))
    for doc, (start, end) in enumerate(pairwise(offsets)):
        for chunk_start in range(start, end, _POOLING_BATCH_SIZE):
            chunk = vectors.take(
                buckets[
                    chunk_start : min(
                        end, chunk_start + _POOLING_BATCH_SIZE + _NUM_LAGS
                    )
                ],
                axis=0,
            )
            sums[doc] += chunk[:_POOLING_BATCH_SIZE].sum(axis=0)
            for lag in range(_NUM_LAGS):
                shifted = chunk[lag + 1 :][:_POOLING_BATCH_SIZE]
                similarity[doc, lag] += np.vdot(shifted, chunk[: len(shifted)])
    n_words = np.diff(offsets)[:, None]
    means = sums / np.maximum(n_words, 1)
    similarity = similarity / np.maximum(n_words, 1)
    return np.column_stack(
        (means, np.linalg.norm(means, axis=1), similarity, np.log1p(n_words))
    )


def _score_block(block: pa.Array, model: QualityModel) -> pa.Array:
    features = _pool_features(block, model.word_vectors)
    has_words = features[:, -1] > 0
    # Round for determinism: floating-point error in matrix products varies with row position.
    return pa.array(model.network.probabilities(features).round(9) * has_words)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
