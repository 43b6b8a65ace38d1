"""Test the quality and toxicity scorers against reference loops, and for label leakage."""

import math
import re
import tracemalloc
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_documents_df, generate_text
from tests.support import assert_same_rows, rows
from waystation.llm import quality_classifier, queries, toxicity
from waystation.llm.crf import CRFTagger
from waystation.llm.texts import TextBuffer, Tokens, token_hashes
from waystation.llm.toxicity import ToxicityModel, score_toxicity

TEXTS = [
    None,
    "",
    "One",
    "Hm... üb, ka!! LO",
    generate_text(1, 150),
    generate_text(2, 4097),
    generate_text(3, 9000),
]


def word_hash(word):
    single_token = Tokens(np.array([0]), np.array([len(word)]), np.array([0, 1]))
    return int(token_hashes(TextBuffer.of(pa.array([word])), single_token)[0])


def hash_to_buckets(text, n_buckets):
    words = re.findall(
        rb"[0-9A-Za-z\x80-\xFF]+|[^0-9A-Za-z\x80-\xFF\s]+", (text or "").encode()
    )
    return [word_hash(word) % n_buckets for word in words]


def test_context_vector_sums_match_reference():
    next_dims, prev_dims = np.random.default_rng(0).integers(
        8, size=(2, 4, 64), dtype=np.int16
    )
    expected = np.zeros((64, 8), np.int64)
    for left, right in (
        pair for text in TEXTS for pair in pairwise(hash_to_buckets(text, 64))
    ):
        for i, sign in enumerate([1, -1, 1, -1]):
            expected[left, next_dims[i, right]] += sign
            expected[right, prev_dims[i, left]] += sign
    batches = [pa.array(TEXTS[:5]), pa.array(TEXTS[5:])]
    assert (quality_classifier._sum_context_vectors(batches, 64, 8) == expected).all()


def test_chunked_pooling_matches_reference():
    embeddings = np.random.default_rng(0).normal(size=(64, 5))
    for text, pooled in zip(
        TEXTS, quality_classifier._pool_features(pa.array(TEXTS), embeddings)
    ):
        vectors = [embeddings[bucket] for bucket in hash_to_buckets(text, 64)]
        mean = sum(vectors, np.zeros(5)) / max(len(vectors), 1)
        lag_similarities = [
            sum(map(np.dot, vectors, vectors[lag:])) / max(len(vectors), 1)
            for lag in (1, 2)
        ]
        assert pooled == pytest.approx(
            [*mean, math.hypot(*mean), *lag_similarities, math.log1p(len(vectors))]
        )


def slots_of(words):
    word_slots = [word_hash(word) >> 42 for word in words]
    stem_slots = [word_hash(word[:5]) >> 42 for word in words]
    features = zip(word_slots, stem_slots, [0, *word_slots], [*word_slots[1:], 0])
    return [
        [feature_type << 22 | slot for feature_type, slot in enumerate(slots)]
        for slots in features
    ]


def reference_marginals(scores, transitions):
    potentials = [np.exp(transitions + [0, score]) for score in scores]
    forward = [np.array([1.0, 0])]
    backward = [np.ones(2)]
    for forward_potential, backward_potential in zip(potentials, reversed(potentials)):
        forward.append(forward[-1] @ forward_potential / forward[-1].sum())
        backward.append(backward_potential @ backward[-1] / backward[-1].sum())
    return [a[1] * b[1] / (a @ b) for a, b in zip(forward, reversed(backward))][1:]


def test_document_toxicity_scores_match_reference(spark):
    words = (
        re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())
        for text in TEXTS
    )
    features = list(map(slots_of, words))
    rng = np.random.default_rng(0)
    slots = sorted(
        {
            slot
            for doc_features in features
            for word_slots in doc_features
            for slot in word_slots
        }
    )
    weights = dict(zip(slots, rng.integers(-8, 5, len(slots)) / 4))
    tagger = CRFTagger(
        np.array(slots), np.array([*weights.values()]), rng.normal(size=(2, 2))
    )
    expected = []
    for doc_id, doc_features in enumerate(features):
        marginals = reference_marginals(
            [sum(map(weights.get, word_slots)) for word_slots in doc_features],
            tagger.transitions,
        )
        window_sums = [
            sum(marginals[start : start + 100]) for start in range(len(marginals))
        ]
        score = (
            1 / (1 + math.exp(2 - 0.5 * math.sqrt(max(window_sums))))
            if marginals
            else 0.0
        )
        expected.append((doc_id, score, float(sum(marginals))))
    model = ToxicityModel(tagger, np.array([-2, 0.5]))
    scored_df = score_toxicity(make_documents_df(spark, enumerate(TEXTS)), model)
    assert_same_rows(scored_df.select("doc_id", "score", "toxic_words"), expected)


@pytest.fixture(scope="module")
def random_field():
    rng = np.random.default_rng(0)
    weights = np.resize((rng.integers(-6, 6, 1009) / 4).astype(np.float16), 4 << 22)
    return weights, np.array([[1.0, -1.5], [-2.0, 1.5]])


@pytest.mark.parametrize("piece_bytes", [1, 50, 1000])
@pytest.mark.parametrize(
    "text",
    [
        *TEXTS[:4],
        "... " * 400,
        "x" * 3000,
        "ÄB " + generate_text(4, 300) + " ." * 700 + " süß" * 200,
    ],
    ids=["null", "empty", "word", "signs", "no words", "one long word", "prose"],
)
def test_chunked_toxicity_tagging_matches_unchunked(random_field, text, piece_bytes):
    batch = pa.array([text], pa.string())
    unchunked, chunked = (
        toxicity._tag_block(batch, *random_field, size) for size in (10**9, piece_bytes)
    )
    assert chunked.spans.to_pylist() == unchunked.spans.to_pylist()
    assert np.array(chunked[:3]) == pytest.approx(np.array(unchunked[:3]), rel=1e-9)


def test_tagging_long_text_has_bounded_peak_memory(random_field):
    batch = pa.array([generate_text(5, 10_000) * 150])
    tracemalloc.start()
    toxicity._tag_block(batch, *random_field)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 5 * batch.nbytes


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path, job):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    flipped = labels.to_pylist()
    for row in flipped:
        if crc32(str(row["doc_id"]).encode()) % 5 == 0:
            row |= {name: 1 - row[name] for name in ("quality", "toxic")}
    assert flipped != labels.to_pylist()
    pq.write_table(
        pa.Table.from_pylist(flipped, labels.schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(job(spark, str(tmp_path)), rows(job(spark, sample_dir)))
