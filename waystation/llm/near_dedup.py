"""Near-duplicate document clustering with ProbMinHash, LSH banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    sha2,
    unhex,
)

from waystation.graph.components import connected_components, relabel_edges
from waystation.llm.arrays import hash_pairs, lengths_to_offsets
from waystation.llm.frames import left_join_lookup
from waystation.llm.long_sketches import (
    long_band_keys,
    compute_long_sketch,
    may_reach_threshold,
)
from waystation.llm.probminhash import (
    NO_DIFFERENCES,
    EMPTY_BAG,
    ShingleBag,
    PivotDifferences,
    compute_pivot_differences,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from waystation.llm.texts import make_list_array, map_blocks, make_struct_array
from waystation.operators.skew import aggregate_for_skew_join, salted_join
from waystation.sources.scratch import Materializer, materialize, workspace

_ROUNDING_TOLERANCE = 1e-9
_INITIAL_PIVOTS = 16
# A group is large if more than this many members are outside its central cluster.
_LARGE_GROUP_SIZE = 64
_SPANS_CLUSTERS_SQL = "min(label) < max(label) AS is_divided"


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle width and LSH banding parameters.

    With the default banding, the false negative rate is about 1 in 17,000 for pairs with
    similarity 0.8, and 1 in 4 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6

    @property
    def max_odds(self) -> float:
        """Maximum ratio of unshared to shared shingle weight for a near-duplicate pair."""
        return 1 / (self.threshold - 2 * _ROUNDING_TOLERANCE) - 1


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of near duplicates.

    Two texts are near duplicates if the probability Jaccard index of their lowercase word
    shingles, weighted by count, meets the threshold. Every edge is verified against the texts.

    Exact duplicates are collapsed first. The remaining documents are compared with the smallest-id
    document (the pivot) of each LSH bucket, which links a cluster of any size in linear time.
    Buckets that still span several clusters are resolved by `_link_remaining_members` rather than
    capped. No pair is verified twice.

    A null text forms its own cluster, and a null id gets a null ``class_id``. Texts without words
    match only exact duplicates. Texts are never truncated. Rows that share an id get the smallest
    ``class_id`` of any of their texts. Empty input produces empty output.
    """
    clustered = left_join_lookup(
        docs, _find_duplicates(docs, similarity), doc_id=col("doc_id")
    )
    return clustered.withColumn("class_id", coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest id of each `group_near_duplicates` cluster and drop repeated rows.

    Null texts and null ids are retained. Identical texts, including empty ones, keep the smallest id.
    Texts are never truncated. All columns are preserved, and empty input produces empty output.
    """
    representatives = docs.join(
        _find_duplicates(docs, similarity).select("doc_id"), "doc_id", "left_anti"
    )
    # Deduplicate by text only where an id repeats, to avoid shuffling the other texts.
    id_counts = aggregate_for_skew_join(docs, ["doc_id"], expr("count(*) AS n_rows"))
    duplicate_ids = materialize(id_counts.filter("n_rows > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return representatives
    same_id = representatives["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    deduplicated = representatives.join(
        duplicate_ids, same_id, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return representatives.join(duplicate_ids, same_id, "left_anti").union(deduplicated)


def _find_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for all but the smallest-id document of each cluster."""
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).dropna()
    digest = unhex(sha2("text", 256)).alias("digest")
    bands = map_blocks(
        partial(_compute_band_keys, similarity=similarity), "array<long>", "text"
    )
    with workspace(docs.sparkSession) as store:
        sketches = store(texts.select("doc_id", digest, bands.alias("bands")))
        distinct_docs = store(
            sketches.groupBy("digest", "bands").agg(F.min("doc_id").alias("doc_id"))
        )
        band_keys = distinct_docs.select("doc_id", explode("bands").alias("group"))
        buckets = aggregate_for_skew_join(
            band_keys, ["group"], expr("min(doc_id) pivot"), expr("count(*) size")
        )
        members = store(band_keys.join(buckets.filter("size > 1"), "group"))
        texts = store(
            texts.join(store(members.select("doc_id").distinct()), "doc_id").distinct()
        )

        non_pivots = members.filter("doc_id != pivot")
        checked_pairs = store(_verify(_distinct_pairs(non_pivots), texts, similarity))
        labels = _label_components(checked_pairs.filter("is_link"), store)
        if not (
            cross_cluster_members := store(
                _get_cross_cluster_members(non_pivots, labels)
            )
        ).isEmpty():
            candidates = _group_by_prefix_filter(
                cross_cluster_members, texts, similarity, store
            )
            labels = _link_remaining_members(
                candidates, texts, labels, checked_pairs, similarity, store
            )

        digest_labels = _join_labels(distinct_docs, labels).select("digest", "label")
        duplicates = sketches.join(digest_labels, "digest").filter("label < doc_id")
        return materialize(
            duplicates.groupBy("doc_id").agg(F.min("label").alias("class_id"))
        )


def _get_cross_cluster_members(non_pivots: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span clusters, each with its pivot's cluster label."""
    buckets = aggregate_for_skew_join(
        _join_labels(non_pivots, labels), ["group"], expr(_SPANS_CLUSTERS_SQL)
    )
    unresolved = non_pivots.join(buckets.filter("is_divided"), "group")
    with_pivot_labels = _join_labels(
        unresolved.selectExpr("pivot AS doc_id", "doc_id AS member"), labels
    )
    return with_pivot_labels.select("label", "member").distinct()


def _link_remaining_members(
    members: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    checked_pairs: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find the missing edges in each `_group_by_prefix_filter` group and return updated labels.

    Each round compares a few pivots per group with members of other clusters and then removes
    them, until one cluster remains. Picking pivots both inside and outside the central cluster lets
    a large cluster merge its remaining duplicates and drop outliers from the candidates without any
    intra-cluster comparisons. Pairs are prefiltered by their long sketches before exact
    verification. Groups that are still large after the first round are split.
    """
    if (members := _prune_candidates(members, labels, similarity, store)) is None:
        return labels
    sketch = compute_long_sketch("text", similarity.shingle_words).alias("sketch")
    sketches = store(
        texts.join(aggregate_for_skew_join(members, ["doc_id"]), "doc_id").select(
            "doc_id", sketch
        )
    )
    sketch_filter = may_reach_threshold("sketch_a", "sketch_b", similarity.threshold)
    pivot_rank = row_number().over(
        Window.partitionBy("group", "is_central").orderBy("need", "doc_id")
    )
    is_viable = f"""label != its.label AND odds + its.odds <= {similarity.max_odds}
                   AND offer >= its.need AND its.offer >= need"""
    n_pivots = _INITIAL_PIVOTS
    while members is not None:
        pivots = store(
            members.withColumn("turn", pivot_rank).filter(f"turn <= {n_pivots}")
        )
        pivot_bounds = pivots.selectExpr(
            "group", "doc_id pivot", "struct(label, odds, need, offer) its"
        )
        candidate_pairs = _distinct_pairs(
            salted_join(members, pivot_bounds, ["group"]).filter(is_viable)
        )
        new_pairs = candidate_pairs.join(checked_pairs, ["a", "b"], "left_anti")
        newly_checked = store(
            _verify(
                _join_pair_values(new_pairs, sketches).filter(sketch_filter),
                texts,
                similarity,
            )
        )
        if not (edges := newly_checked.filter("is_link").drop("is_link")).isEmpty():
            merged_labels = _label_components(
                store(relabel_edges(edges, labels)), store
            )
            labels = store(
                _compose_labels(labels, merged_labels).union(
                    merged_labels.join(labels, "doc_id", "anti")
                )
            )
        remaining = members.join(pivots, ["group", "doc_id"], "left_anti")
        members = _prune_candidates(remaining, labels, similarity, store)
        if members is not None and n_pivots == _INITIAL_PIVOTS:
            members = _split_large_groups(members, sketches, labels, similarity, store)
        checked_pairs = checked_pairs.union(newly_checked)
        n_pivots = 4 * n_pivots
    return labels


def _split_large_groups(
    members: DataFrame,
    sketches: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame | None:
    """Rebucket large groups using longer LSH bands, then apply `_prune_candidates`.

    Bands grow by two registers each time the group size triples. This keeps bucket sizes stable for
    texts with similarity around 0.57, and the work scales as O(n^1.4) in the group size.
    """
    non_central_count = expr("count_if(NOT is_central) AS n_outside")
    band_size_sql = f"{similarity.band_size} + 2 * int(ceil(log(3, 2 * n_outside / {_LARGE_GROUP_SIZE})))"
    large_groups = store(
        aggregate_for_skew_join(members, ["group"], non_central_count)
        .filter(f"n_outside > {_LARGE_GROUP_SIZE}")
        .selectExpr("group", f"{band_size_sql} AS band_size")
    )
    if not (band_sizes := large_groups.agg(collect_set("band_size")).first()[0]):
        return members
    # A document rebucketed from several groups keeps its loosest bounds.
    loosest_bounds = ("min(need) AS need", "max(offer) AS offer", "min(odds) AS odds")
    large_group_members = store(
        members.join(large_groups, "group")
        .groupBy("doc_id", "band_size")
        .agg(*map(expr, loosest_bounds))
    ).withColumn("is_central", lit(False))
    parts = [members.join(large_groups, "group", "left_anti").drop("label")]
    for band_size in band_sizes:
        band_keys = explode_outer(
            long_band_keys("sketch", band_size, similarity.threshold)
        )
        with_sketches = large_group_members.filter(col("band_size") == band_size).join(
            sketches, "doc_id"
        )
        parts.append(
            with_sketches.withColumn("group", band_keys).drop("band_size", "sketch")
        )
    return _prune_candidates(
        store(reduce(DataFrame.unionByName, parts)), labels, similarity, store
    )


def _group_by_prefix_filter(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Group members that share `compute_pivot_differences` entries, as an exact prefix filter.

    In the group for the rarest differences that two duplicates share, two conditions hold. Each
    document's ``offer`` is at least the other's ``need``, which filters out texts that are merely
    edits of the same original. Their ``odds`` also sum to at most ``max_odds``, which filters out
    texts that only share boilerplate.
    """
    diff_schema = (
        "array<struct<shingle: long, weight: long, share: double, need: double>>"
    )
    pivot_diffs = partial(_compute_pivot_differences, similarity=similarity)
    pivot_diffs = map_blocks(
        pivot_diffs, f"is_far boolean, near {diff_schema}", "text_a", "text_b"
    )
    empty_pivot_diffs = map_blocks(
        partial(_compute_empty_pivot_differences, similarity=similarity),
        diff_schema,
        "text",
    )
    compared = store(
        _join_pair_values(members, texts).select(
            expr("b doc_id"),
            expr("xxhash64(text_a, text_b) member"),
            pivot_diffs.alias("its"),
        )
    )
    far_texts = texts.join(
        aggregate_for_skew_join(compared.filter("its.is_far"), ["doc_id"]), "doc_id"
    )
    far_diffs = store(
        far_texts.select(
            "doc_id", expr("xxhash64(text) member"), empty_pivot_diffs.alias("own")
        )
    )
    all_diffs = compared.selectExpr("doc_id", "member", "its.near AS listed").union(
        far_diffs
    )
    postings = all_diffs.selectExpr("doc_id", "member", "inline(listed)")
    shingle_stats = aggregate_for_skew_join(
        postings, ["shingle"], expr("count(*) size"), expr("bit_xor(member) group")
    )
    cumulative_window = Window.partitionBy("doc_id", "member").orderBy(
        desc("size"), "group"
    )
    return store(
        postings.join(shingle_stats.filter("size > 1"), "shingle")
        .groupBy("doc_id", "member", "need", "size", "group")
        .agg(F.sum("weight").alias("weight"), F.sum("share").alias("share"))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in ("weight", "share")}
        )
        .selectExpr(
            "group",
            "doc_id",
            "need",
            "2 * weight - need AS offer",
            "try_divide(1, share) - 1 AS odds",
            "false AS is_central",
        )
        .filter(f"odds <= {similarity.max_odds}")
    )


def _prune_candidates(
    members: DataFrame,
    labels: DataFrame,
    similarity: SimilarityConfig,
    store: Materializer,
) -> DataFrame | None:
    """Return the members that could still link two clusters, with ``label``, or None if none can.

    ``is_central`` marks the cluster of the member with the lowest ``need`` in each group. Dropping
    members tightens the bounds for the rest, so pruning repeats until a pass removes under 25%.
    """
    previous_count = math.inf
    while True:
        labelled = _join_labels(members.drop("label"), labels)
        group_stats = aggregate_for_skew_join(
            labelled,
            ["group"],
            expr(_SPANS_CLUSTERS_SQL),
            expr("min(odds) AS least_odds"),
            expr("min(need) AS least_need"),
            expr("min(need) FILTER (WHERE NOT is_central) AS least_need_outside"),
            expr("min(struct(need, label)).label AS centre"),
        )
        members = store(
            labelled.join(group_stats.filter("is_divided"), "group")
            .filter(f"odds + least_odds <= {similarity.max_odds}")
            .filter("offer >= IF(is_central, least_need_outside, least_need)")
            .withColumn("is_central", col("label") == col("centre"))
            .select(labelled.columns)
        )
        remaining_count = members.count()
        if remaining_count == 0 or remaining_count > 0.75 * previous_count:
            return members if remaining_count else None
        previous_count = remaining_count


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct (``doc_id``, ``pivot``) pairs as ``a`` and ``b``, with ``a < b``."""
    ordered = candidates.selectExpr(
        "least(doc_id, pivot) AS a", "greatest(doc_id, pivot) AS b"
    )
    return aggregate_for_skew_join(ordered, ["a", "b"])


def _verify(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Flag each pair (``a``, ``b``) with ``is_link`` if its exact similarity meets the threshold."""
    kernel = partial(_compute_similarities, width=similarity.shingle_words)
    is_link = (
        map_blocks(kernel, "double", "text_a", "text_b")
        >= similarity.threshold - _ROUNDING_TOLERANCE
    )
    return _join_pair_values(pairs.select("a", "b"), texts).select(
        "a", "b", is_link.alias("is_link")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join the text or sketch for both ids, suffixing the column name with ``_a`` and ``_b``."""
    value_column = values.columns[1]
    # Force sort-merge joins: duplicates compress so well that their stored size could trigger a broadcast.
    return (
        pairs.toDF("a", "b")
        .join(values.toDF("b", f"{value_column}_b").hint("merge"), "b")
        .join(values.toDF("a", f"{value_column}_a").hint("merge"), "a")
    )


def _label_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Label each ``doc_id`` in the edges (``a``, ``b``) with the smallest id in its component.

    Edges form stars around their pivots, so contracting each id into its smallest neighbour first
    leaves only a small graph for `connected_components`.
    """
    edges = edges.select("a", "b")
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS doc_id", "least(a, b) AS label"
    )
    star_labels = store(endpoints.groupBy("doc_id").agg(F.min("label").alias("label")))
    if (
        components := connected_components(relabel_edges(edges, star_labels))
    ).isEmpty():
        return star_labels
    min_ids = aggregate_for_skew_join(
        components, ["label"], F.min("node").alias("first")
    )
    return store(
        _compose_labels(
            star_labels, components.join(min_ids, "label").select("node", "first")
        )
    )


def _compose_labels(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = labels.join(label_mapping.toDF("label", "coarser"), "label", "left")
    return joined.selectExpr("doc_id", "nvl(coarser, label) AS label")


def _join_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _compute_band_keys(block: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    shingles = weighted_shingles(block, similarity.shingle_words)
    has_words = np.diff(shingles.offsets) > 0
    signatures = compute_signatures(
        shingles, similarity.n_bands * similarity.band_size
    )[has_words]
    band_indices = np.tile(
        np.arange(similarity.n_bands, dtype=np.uint64), (len(signatures), 1)
    )
    keys = reduce(
        hash_pairs, np.split(signatures, similarity.band_size, axis=1), band_indices
    )
    return make_list_array(
        lengths_to_offsets(has_words * similarity.n_bands), keys.ravel().view(np.int64)
    )


def _iter_shingle_pairs(
    first: pa.Array, second: pa.Array, width: int
) -> Iterator[tuple[ShingleBag, ShingleBag]]:
    texts = pa.concat_arrays([first, second]).dictionary_encode()
    get_bag = weighted_shingles(texts.dictionary, width).of_text
    return (
        (get_bag(a), get_bag(b)) for a, b in texts.indices.to_numpy().reshape(2, -1).T
    )


def _compute_similarities(first: pa.Array, second: pa.Array, width: int) -> pa.Array:
    return pa.array(
        [
            probability_jaccard(*pair)
            for pair in _iter_shingle_pairs(first, second, width)
        ]
    )


def _compute_pivot_differences(
    pivots: pa.Array, texts: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    """Return whether each text ``is_far`` from its pivot, and its differences if it is ``near``.

    A text is far if its similarity to the pivot is below the threshold, and near if it is within
    twice the threshold distance, so it can be both. The distance (1 - similarity) is a metric, so
    any two duplicates are both near or both far.
    """
    is_far, near_diffs = [], []
    for text, pivot in _iter_shingle_pairs(texts, pivots, similarity.shingle_words):
        jaccard = probability_jaccard(text, pivot)
        is_near = jaccard >= 2 * similarity.threshold - 1 - 2 * _ROUNDING_TOLERANCE
        is_far.append(jaccard < similarity.threshold)
        near_diffs.append(
            compute_pivot_differences(text, pivot, similarity.max_odds)
            if is_near
            else NO_DIFFERENCES
        )
    return make_struct_array(is_far=np.array(is_far), near=_to_list_array(near_diffs))


def _compute_empty_pivot_differences(
    block: pa.Array, similarity: SimilarityConfig
) -> pa.Array:
    """Compute differences from an empty pivot, the fallback for texts far from their own pivot."""
    bags = map(
        weighted_shingles(block, similarity.shingle_words).of_text, range(len(block))
    )
    return _to_list_array(
        [compute_pivot_differences(bag, EMPTY_BAG, similarity.max_odds) for bag in bags]
    )


def _to_list_array(diffs: list[PivotDifferences]) -> pa.Array:
    hashes, weights, shares, required_overlaps = zip(*diffs)
    sizes = list(map(len, hashes))
    entries = make_struct_array(
        shingle=np.concatenate(hashes).view(np.int64),
        weight=np.concatenate(weights),
        share=np.concatenate(shares),
        need=np.repeat(required_overlaps, sizes),
    )
    return make_list_array(lengths_to_offsets(sizes), entries)
