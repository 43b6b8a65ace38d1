"""Tests for the quality classifier and toxicity tagger on held-out labels and edge cases."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import collect, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, rows, make_df
from waystation.llm import queries
from waystation.llm.arrays import lengths_to_offsets
from waystation.llm.crf import pairwise_marginals
from waystation.llm.quality_classifier import (
    fit_mlp,
    fit_quality_model,
    build_random_index,
    score_quality,
)
from waystation.llm.spans import SPANS_TYPE
from waystation.llm.tables import read_table, read_training_labels
from waystation.llm.toxicity import (
    calibrate,
    fit_span_tagger,
    fit_toxicity_model,
    score_toxicity,
)
from waystation.llm.training import held_out, sample_labelled_texts, sigmoid

# A made-up insult used as synthetic toxic content.
TOXIC_PHRASE = "grobnik zorf"

SCORERS = {
    "quality": (fit_quality_model, score_quality, []),
    "toxicity": (fit_toxicity_model, score_toxicity, ["toxic_words", "toxic_spans"]),
}


def make_labels_df(spark, records):
    return make_df(spark, "doc_id bigint, label int", records)


@pytest.mark.parametrize(
    ("job", "label", "least_recall"),
    [(queries.quality_scores, "quality", 0.9), (queries.toxicity_scores, "toxic", 0.9)],
)
def test_held_out_accuracy(
    compiling_spark, largest_sample_dir, job, label, least_recall
):
    scored_df = job(compiling_spark, largest_sample_dir).filter("held_out")
    labelled_df = scored_df.join(
        read_table(compiling_spark, largest_sample_dir, "labels"), "doc_id"
    )
    y_true, y_pred, y_score = np.array(
        rows(labelled_df.select(label, "predicted", "score"))
    ).T
    assert all(
        np.mean(y_pred[y_true == value] == value) > least_recall for value in (0, 1)
    )
    assert np.mean(y_pred == y_true) > 0.98
    assert np.mean((y_score - y_true) ** 2) < 0.015


def test_training_labels_exclude_held_out_rows(spark, sample_dir):
    train_labels_df = read_training_labels(spark, sample_dir, "toxic")
    assert train_labels_df.count() > 0 and train_labels_df.filter(held_out()).isEmpty()


@pytest.mark.parametrize("scorer", SCORERS)
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(903, 1), (905, 1)],
        [(900, 1), (903, 0), (907, 1), (908, 0), (904, None), (None, 1)],
    ],
    ids=["no labels", "one label", "both labels"],
)
def test_scores_edge_case_rows(spark, scorer, labels):
    fit, score, extra_columns = SCORERS[scorer]
    docs = make_documents_df(spark, edge_case_rows())
    actual = collect(
        score(docs, fit(docs, make_labels_df(spark, labels))),
        "score",
        "predicted",
        *extra_columns,
    )
    scores = {row[0]: row[1] for row in actual}
    assert len(actual) == len(edge_case_rows()) and all(
        0 <= value <= 1 for value in scores.values()
    )
    assert scores[900] == scores[901] == scores[902] == 0
    assert scores[908] == scores[-909] == scores[None]
    if not labels:
        assert scores[905] == {"quality": 0.5, "toxicity": 0}[scorer]


@pytest.mark.parametrize("scorer", SCORERS)
def test_empty_input_returns_no_rows(spark, scorer):
    (fit, score, _), docs = SCORERS[scorer], make_documents_df(spark, [])
    assert score(docs, fit(docs, make_labels_df(spark, [(1, 1)]))).collect() == []


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents_df(
        spark, [(n, "same" if n < 3 else generate_text(n, 5)) for n in range(40)]
    )
    labels = make_labels_df(spark, [(n, n % 2) for n in range(10, 90)])
    assert sample_labelled_texts(docs, labels, 7).count() == 7
    sample_df = sample_labelled_texts(
        docs, make_labels_df(spark, [(0, 0), (1, 1), (2, 0), (3, 2)]), 7
    )
    assert_same_rows(sample_df.select("text", "label"), [("same", 1)])


def test_words_in_similar_contexts_get_similar_vectors(spark):
    texts = [(1, "pet the cat now"), (2, "pet the dog now"), (3, "a ship sails")] * 3
    vectors = build_random_index(make_documents_df(spark, texts, 1))
    assert (vectors == build_random_index(make_documents_df(spark, texts, 4))).all()
    embeddings = vectors[vectors.any(axis=1), :-1]
    is_similar = np.triu(embeddings @ embeddings.T, 1) > 0.99
    assert len(embeddings) == 8 and is_similar.sum() == 1


def test_temperature_scaling_calibrates_overfitted_mlp():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 30))
    true_probs = sigmoid(2 * features[:, 0])
    mlp = fit_mlp(
        features[:1000], (rng.random(1000) < true_probs[:1000]).astype(int), 32
    )

    def held_out_mse(model):
        return np.mean((model.probabilities(features[1000:]) - true_probs[1000:]) ** 2)

    assert mlp.temperature > 1
    assert held_out_mse(mlp) < 0.7 * held_out_mse(mlp._replace(temperature=1))


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [3, 0, 1, 7, 2]
    transitions = rng.normal(size=(2, 2))
    scores = 3 * rng.normal(size=sum(lengths))
    offsets = lengths_to_offsets(lengths)
    expected = np.zeros((2, 2, len(scores)))
    for start, length in zip(offsets, lengths):
        positions = np.arange(start, start + length)
        for tags in product((0, 1), repeat=length) if length else ():
            prev_tags = (0, *tags[:-1])
            path_score = transitions[prev_tags, tags].sum() + scores[positions] @ tags
            expected[prev_tags, tags, positions] += np.exp(path_score)
    actual = pairwise_marginals(scores, offsets, transitions)
    assert actual == pytest.approx(expected / expected.sum(axis=(0, 1)))


@pytest.mark.parametrize("labelled", ["documents", "spans"])
def test_toxic_span_offsets(spark, labelled):
    texts = [
        f"{generate_text(n, 9)} {TOXIC_PHRASE * (n % 4 == 0)} {generate_text(n + 500, 9)}"
        for n in range(200)
    ]
    if labelled == "documents":
        labels = make_labels_df(
            spark, [(n, int(TOXIC_PHRASE in text)) for n, text in enumerate(texts)]
        )
        model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels)
    else:
        starts = [text.find(TOXIC_PHRASE) for text in texts]
        spans = [
            [(start, start + len(TOXIC_PHRASE))] if start > 0 else None
            for start in starts
        ]
        tagged_df = spark.createDataFrame(
            zip(texts, spans), f"text string, toxic_spans {SPANS_TYPE}"
        )
        label = col("toxic_spans").isNotNull().cast("int")
        model = calibrate(
            fit_span_tagger(tagged_df), tagged_df.withColumn("label", label)
        )

    unseen_texts = [
        f"🙂 {generate_text(900, 12)}, {TOXIC_PHRASE.upper()}!",
        generate_text(901, 20),
    ]
    unseen_texts.append(f"{generate_text(902, 3000)} {TOXIC_PHRASE}")
    scored_rows = (
        score_toxicity(make_documents_df(spark, enumerate(unseen_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [row.text[start:end].lower() for start, end in row.toxic_spans]
        for row in scored_rows
    ]
    assert span_texts == [[TOXIC_PHRASE], [], [TOXIC_PHRASE]]
    assert [row.predicted for row in scored_rows] == [1, 0, 1]
