"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import groups
from tests.llm.corpus import collect, make_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows
from waystation.llm import near_dedup, queries
from waystation.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from waystation.llm.probminhash import (
    compute_pivot_differences,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from waystation.llm.tables import read_table


def count_shingles(text, width=5):
    words = text.lower().encode().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return Counter(tuple(words[start : start + width]) for start in starts)


def reference_probability_jaccard(x, y):
    # Group shingles by weight pair, since equal pairs have the same denominator.
    weight_pair_counts = Counter((x[key], y[key]) for key in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def expected_clusters(rows):
    texts = {doc_id: text for doc_id, text in rows if None not in (doc_id, text)}
    shingles = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in combinations(texts, 2):
        has_overlap = not shingles[a].keys().isdisjoint(shingles[b].keys())
        if (
            texts[a] == texts[b]
            or has_overlap
            and reference_probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return [(doc_id, min(clusters[doc_id])) for doc_id, _ in rows]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_signatures_approximate_exact_similarity():
    texts = ["a b c d", "a a a a a a b c e", "a b b b c d d", "a", "z"]
    texts += [generate_text(1, 900), generate_text(2, 700)]
    shingles = weighted_shingles(pa.array(texts), 1)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        exact = reference_probability_jaccard(
            count_shingles(texts[a], 1), count_shingles(texts[b], 1)
        )
        assert probability_jaccard(
            shingles.of_text(a), shingles.of_text(b)
        ) == pytest.approx(exact)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)
    unbatched_signature = compute_signatures(
        weighted_shingles(pa.array(texts[-1:]), 1), 4096
    )
    assert (unbatched_signature == signatures[-1]).all()


def test_pivot_differences_of_similar_texts_satisfy_overlap_bounds():
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(1, 14))) for _ in range(9000)
    ]
    get_shingles = weighted_shingles(pa.array(texts), 1).of_text
    for start in range(0, len(texts), 3):
        x, y, pivot = map(get_shingles, range(start, start + 3))
        if similarity := probability_jaccard(x, y):
            x_diff, y_diff = (
                compute_pivot_differences(shingles, pivot, 1 / similarity - 1)
                for shingles in (x, y)
            )
            x_shared = np.isin(x_diff.hashes, y_diff.hashes)
            y_shared = np.isin(y_diff.hashes, x_diff.hashes)
            assert (
                2 * x_diff.weights[x_shared].sum() >= x_diff.need + y_diff.need - 1e-9
            )
            odds = (
                1 / x_diff.shares[x_shared].sum()
                + 1 / y_diff.shares[y_shared].sum()
                - 2
            )
            assert odds <= 1 / similarity - 1 + 1e-9


def test_clusters_edge_cases_transitive_chains_and_borderline_pairs(spark):
    words = generate_text(1, 400).split()
    chain = [(30 - n, " ".join(words[8 * n : 8 * n + 100])) for n in range(12)]
    # The first pair shares 80 of 100 shingles; the second shares only 79.
    at_threshold = [(40, generate_text(2, 104)), (41, generate_text(2, 84).upper())]
    below_threshold = [(42, generate_text(3, 104)), (43, generate_text(3, 83))]
    weighted = [
        (44, "la " * 300 + generate_text(4, 9)),
        (45, "la " * 300 + generate_text(5, 9)),
        (46, ""),
    ]
    rows = chain + at_threshold + below_threshold + weighted + edge_case_rows()
    expected = expected_clusters(rows)
    assert {(30, 19), (41, 40), (43, 43), (45, 44), (901, 46), (902, 902)} <= set(
        expected
    )
    assert_same_rows(
        collect(group_near_duplicates(make_documents_df(spark, rows)), "class_id"),
        expected,
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate pairs submitted for verification in each pass."""
    pairs_by_pass = []
    original_verify = near_dedup._verify

    def verify_spy(pairs_df, *args):
        pairs_by_pass.append(pairs_df.collect())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    return pairs_by_pass


def test_skewed_buckets_preserve_clusters_without_all_pairs_comparison(spark, verified):
    base = generate_text(1, 150)
    footer = generate_text(2, 60)
    base_variants = [
        (500 - n, apply_random_edits(base, n, 1 + n % 5)) for n in range(150)
    ] + [(501, base)]
    dissimilar = [(n, f"{generate_text(n + 10, 30)} {footer}") for n in range(150)]
    near_duplicates = [
        (200 + n, dissimilar[n][1] + " too") for n in range(100, 150, 10)
    ]
    rows = base_variants + dissimilar + near_duplicates
    # LSH bands this short make the dissimilar documents collide as well.
    clustered_df = group_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(n_bands=12, band_size=1)
    )
    assert_same_rows(collect(clustered_df, "class_id"), expected_clusters(rows))
    assert len(verified) > 1 and sum(map(len, verified)) < 15 * len(rows)


def generate_templated_pages(n_pages):
    """Return templated pages and their expected clusters from an all-pairs comparison.

    Each of the template's 30 slots holds one of four words. Every tenth page copies the previous
    one with up to nine slots changed. A page has 396 shingles, and each slot appears in five.
    """
    slots = np.random.default_rng(n_pages).integers(4, size=(n_pages, 30))
    for page in range(9, n_pages, 10):
        slots[page] = (slots[page - 1] + (np.arange(30) <= page // 10 % 9)) % 4
    words, rows = [f"word{n}" for n in range(400)], []
    for page, choices in enumerate(slots):
        words[12::13] = [
            f"blank{position}-{choice}" for position, choice in enumerate(choices)
        ]
        rows.append((page, " ".join(words)))
    n_unshared = 5 * (slots[:, None] != slots).sum(axis=2)
    edges = np.argwhere((396 - n_unshared) / (396 + n_unshared) >= 0.8).tolist()
    return rows, [
        (page, min(cluster)) for page, cluster in groups(range(n_pages), edges).items()
    ]


def test_templated_pages_cluster_correctly_with_subquadratic_verifications(
    compiling_spark, verified
):
    verification_counts = []
    for n_pages in (300, 600, 1200):
        rows, expected = generate_templated_pages(n_pages)
        clustered_df = group_near_duplicates(make_documents_df(compiling_spark, rows))
        assert_same_rows(collect(clustered_df, "class_id"), expected)
        pairs = [pair for pass_pairs in verified for pair in pass_pairs]
        assert len(pairs) == len(set(pairs))
        verification_counts.append(len(pairs))
        verified.clear()
    assert all(
        current < 2.5 * previous for previous, current in pairwise(verification_counts)
    ), verification_counts
    assert verification_counts[-1] < 32 * 1200


def test_job_matches_reference_clusters_on_sample_data(compiling_spark, sample_dir):
    docs_df = read_table(compiling_spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    actual_df = queries.near_duplicate_classes(compiling_spark, sample_dir)
    assert_same_rows(actual_df, expected_clusters(docs_df.collect()))


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        ([], []),
        (
            [(2, "a b"), (1, "A  b"), (1, "A  b"), (3, None), (4, None)],
            [(1,), (3,), (4,)],
        ),
    ],
)
def test_keeps_one_document_per_cluster(spark, rows, kept):
    assert_same_rows(
        collect(drop_near_duplicates(make_documents_df(spark, rows))), kept
    )
