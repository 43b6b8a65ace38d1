"""Corpus sharding that co-locates all copies of a token window in one shard's index.

Searching every document in every shard would be quadratic. Instead, each window gets an *anchor*:
its minimizer, the shorter n-gram in it with the lowest hash. Equal windows have equal anchors.

1. An anchor that occurs once cannot be part of a repeat, which prunes most text before shuffling.
2. Every other anchor uses one of its occurrences as its routing key (``home``). The anchors of a
   duplicated passage pick the same location, so the passage is routed to a single shard intact.
3. The shard's index compares the actual tokens to determine which windows are repeats.

A skewed key with more text than fits in a shard is salted across several. Each resolves its own
repeats, and the few unresolved windows are reprocessed with longer anchors. Hashes are only used
for routing, so collisions add work but never change the result. Tables with array columns use
sort-merge joins, because Spark underestimates their size too much to choose a broadcast safely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, struct, xxhash64

from waystation.llm.arrays import (
    iter_blocks,
    changes,
    split_ranges,
    range_coverage_mask,
    reduce_windows,
    lengths_to_offsets,
    segment_ids,
    segment_ids_at,
    runs,
    window_counts,
    window_hashes,
)
from waystation.llm.frames import left_join_lookup
from waystation.llm.spans import merge_spans
from waystation.llm.texts import (
    TextBuffer,
    Tokens,
    map_arrow_partitions,
    iter_row_blocks,
    unnest,
)
from waystation.sources.scratch import Materializer, materialize, workspace

# A passage is a slice (``content``) of a document at byte offset ``start``. ``version``
# distinguishes different texts that share a document id.
_PASSAGE_KEY = ["doc_id", "version", "start"]
_PASSAGE_KEY_SCHEMA = "doc_id long, version int, start int"


@dataclass(frozen=True)
class RepeatSearch:
    """Repeat detection config: the match criteria and the per-shard search function."""

    width: int
    anchor_width: int
    within_documents: bool
    shard_tokens: int
    # Splits each full ``content`` into overlapping chunks with ``start`` offsets, so that no Python
    # worker has to load a long text. Each window belongs to exactly one chunk.
    in_pieces: Callable[[DataFrame], DataFrame]
    split: Callable[[TextBuffer], Tokens]
    values: Callable[[TextBuffer, Tokens], np.ndarray]
    # Takes passages in corpus order with their ids, and flags the tokens at which a repeat starts.
    find: Callable[[TextBuffer, Tokens, np.ndarray], np.ndarray]

    def __post_init__(self):
        if not 1 <= self.anchor_width <= self.width <= self.shard_tokens // 4:
            raise ValueError(
                "a window needs at least one token, and a shard four windows"
            )

    @property
    def home_windows(self) -> int:
        """Number of windows per routing key, sized so one copy of each fills a quarter shard."""
        return self.shard_tokens // (4 * self.width)


def add_repeated_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Add ``removed_spans``: the byte spans of ``text`` covered by repeated windows."""
    doc_keys = {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}
    passages = docs.filter("doc_id IS NOT NULL").select(
        *(column.alias(name) for name, column in doc_keys.items()),
        lit(0).alias("start"),
        col("text").cast("binary").alias("content"),
    )
    passages = search.in_pieces(passages)
    span_dfs = []
    for seed in count():
        with workspace(docs.sparkSession) as store:
            routed = _route(passages, search, store)
            results = materialize(
                _search(_assign_splits(routed, search, seed, store), search)
            )
        span_dfs.append(results.filter("content IS NULL"))
        passages = results.filter("content IS NOT NULL").drop("end")
        if passages.isEmpty():
            break
        width_diff = search.width - search.anchor_width
        search = replace(search, anchor_width=search.width - width_diff // 4)
    spans = (
        reduce(DataFrame.union, span_dfs)
        .groupBy(*doc_keys)
        .agg(collect_list(struct("start", "end")).alias("removed_spans"))
    )
    annotated = left_join_lookup(docs, spans.hint("merge"), **doc_keys)
    return annotated.withColumn("removed_spans", merge_spans(col("removed_spans")))


def _route(passages: DataFrame, search: RepeatSearch, store: Materializer) -> DataFrame:
    """Return passage slices that may contain a repeat, with routing key ``home`` and ``size``."""

    def find_anchors(batches):
        for batch in batches:
            yield from (
                _compute_anchor_runs(batch[rows], search)
                for rows in iter_row_blocks(batch["content"])
            )

    def slice_candidates(batches):
        for batch in batches:
            yield from (
                _slice_passages(batch[rows], search)
                for rows in iter_row_blocks(batch["content"])
            )

    anchor_run_schema = (
        f"{_PASSAGE_KEY_SCHEMA}, first long, n_windows long, anchor long, n_places long"
    )
    anchor_runs = store(map_arrow_partitions(passages, find_anchors, anchor_run_schema))
    repeat_condition = (
        "sum(n_places) > 1" if search.within_documents else "min(doc_id) < max(doc_id)"
    )
    routing_keys = store(
        anchor_runs.groupBy("anchor")
        .agg(
            expr(
                f"min(xxhash64(doc_id, version, start, first DIV {search.home_windows})) home"
            ),
            expr(f"{repeat_condition} AS recurs"),
        )
        .filter("recurs")
    )
    candidate_runs = store(
        anchor_runs.join(routing_keys, "anchor")
        .groupBy(*_PASSAGE_KEY)
        .agg(
            expr("sort_array(collect_set(struct(first, n_windows, home))) AS stretches")
        )
    )
    candidates = passages.join(candidate_runs.hint("merge"), _PASSAGE_KEY)
    routed_schema = f"{_PASSAGE_KEY_SCHEMA}, content binary, home long, size long"
    return store(map_arrow_partitions(candidates, slice_candidates, routed_schema))


def _assign_splits(
    routed: DataFrame, search: RepeatSearch, seed: int, store: Materializer
) -> DataFrame:
    """Salt skewed routing keys to fit a shard, adding partition key ``share`` and ``is_split``."""
    # Passages that cannot deduplicate each other share a salt, or splitting would make no progress.
    salt_cols = _PASSAGE_KEY if search.within_documents else ["doc_id"]
    routed = routed.withColumn("rival", xxhash64(lit(seed), *salt_cols))
    n_splits_expr = (
        f"ceil(least(sum(size) / {search.shard_tokens}, count(DISTINCT rival) / 4))"
    )
    skewed_keys = (
        routed.groupBy("home")
        .agg(expr(f"{n_splits_expr} AS n_shares"))
        .filter("n_shares > 1")
    )
    return routed.join(store(skewed_keys), "home", "left").selectExpr(
        *_PASSAGE_KEY,
        "content",
        "size",
        "xxhash64(home, pmod(rival, n_shares)) AS share",
        "n_shares IS NOT NULL AS is_split",
    )


def _search(dealt: DataFrame, search: RepeatSearch) -> DataFrame:
    """Search each shard and return repeated spans (null ``content``) and unresolved passages."""

    def search_shards(batches):
        return (
            _find_shard_repeats(shard, search)
            for shard in _pack_shards(batches, search.shard_tokens)
        )

    partitioned = dealt.repartition("share").sortWithinPartitions("share")
    return map_arrow_partitions(
        partitioned, search_shards, f"{_PASSAGE_KEY_SCHEMA}, end int, content binary"
    )


def _compute_anchor_runs(
    passages: pa.RecordBatch, search: RepeatSearch
) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same anchor."""
    texts = TextBuffer.of(passages["content"])
    tokens = search.split(texts)
    hashes = window_hashes(search.values(texts, tokens), search.anchor_width)
    # Pack the position into the low 32 bits so the minimum hash also gives its position.
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimizers = reduce_windows(
        packed, search.width - search.anchor_width + 1, np.minimum
    )

    window_ends = tokens.offsets[:-1] + window_counts(tokens.offsets, search.width)
    is_boundary = np.zeros(tokens.offsets[-1] + 1, bool)
    is_boundary[: len(minimizers)] = changes(minimizers)
    is_boundary[tokens.offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    passage_idx = segment_ids_at(tokens.offsets, boundaries[:-1])
    valid = np.flatnonzero(boundaries[:-1] < window_ends[passage_idx])
    passage_idx = passage_idx[valid]
    first_window = boundaries[valid]
    n_windows = np.diff(boundaries)[valid]

    anchor = hashes[minimizers[first_window].astype(np.uint32)].view(np.int64)
    group_starts = np.flatnonzero(changes(passage_idx, anchor))
    return _build_passage_batch(
        passages,
        passage_idx[group_starts],
        first=(first_window - tokens.offsets[passage_idx])[group_starts],
        n_windows=np.add.reduceat(n_windows, group_starts),
        anchor=anchor[group_starts],
        n_places=np.diff(group_starts, append=len(anchor)),
    )


def _slice_passages(passages: pa.RecordBatch, search: RepeatSearch) -> pa.RecordBatch:
    """Merge adjacent anchor runs with the same routing key and extract their text."""
    texts = TextBuffer.of(passages["content"])
    tokens = search.split(texts).with_gaps(texts)
    offsets, anchor_runs = unnest(passages["stretches"])
    first_window, n_windows, routing_keys = (
        field.to_numpy() for field in anchor_runs.flatten()
    )
    passage_idx = segment_ids(offsets)
    n_skipped = first_window - lengths_to_offsets(n_windows)[:-1]
    group_starts = np.flatnonzero(changes(passage_idx, routing_keys, n_skipped))
    group_idx, first_window, n_windows = split_ranges(
        (first_window + tokens.offsets[passage_idx])[group_starts],
        np.add.reduceat(n_windows, group_starts),
        search.home_windows,
    )
    passage_idx = passage_idx[group_starts][group_idx]
    size = n_windows + search.width - 1
    starts = tokens.starts[first_window]
    ends = tokens.ends[first_window + size - 1]
    return _build_passage_batch(
        passages,
        passage_idx,
        skip=starts - texts.offsets[passage_idx],
        content=texts.slices(starts, ends).to_arrow().cast(pa.binary()),
        home=routing_keys[group_starts][group_idx],
        size=size,
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows sorted by ``share`` into shards of about ``size`` tokens, never splitting a key."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(changes(rows["share"].to_numpy()))
        for start, end in iter_blocks(
            lengths_to_offsets(rows["size"].to_numpy())[group_starts], size
        ):
            yield rows[group_starts[start] : group_starts[end]]
        pending = [rows[group_starts[-1] :]]
    yield from pending


def _find_shard_repeats(shard: pa.RecordBatch, search: RepeatSearch) -> pa.RecordBatch:
    shard = shard.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
    shard = shard.filter(changes(*(shard[name].to_numpy() for name in _PASSAGE_KEY)))
    texts = TextBuffer.of(shard["content"])
    tokens = search.split(texts)
    is_repeat = search.find(texts, tokens, shard["doc_id"].to_numpy())
    is_split = shard["is_split"].to_numpy(zero_copy_only=False)
    passage_starts = tokens.offsets[:-1]
    n_split_windows = window_counts(tokens.offsets, search.width) * is_split
    is_unresolved = (
        range_coverage_mask(
            passage_starts, passage_starts + n_split_windows, len(is_repeat)
        )
        & ~is_repeat
    )

    repeat_runs = runs(is_repeat, tokens.offsets)
    unresolved_runs = runs(is_unresolved, tokens.offsets)
    run_starts, run_ends = np.concatenate((repeat_runs, unresolved_runs), axis=1)
    starts = tokens.starts[run_starts]
    ends = tokens.with_gaps(texts).ends[run_ends + search.width - 2]
    passage_idx = segment_ids_at(tokens.offsets, run_starts)
    n_repeats = len(repeat_runs[0])
    content = (
        texts.slices(starts[n_repeats:], ends[n_repeats:]).to_arrow().cast(pa.binary())
    )
    return _build_passage_batch(
        shard,
        passage_idx,
        skip=starts - texts.offsets[passage_idx],
        end=(
            shard["start"].to_numpy()[passage_idx] + ends - texts.offsets[passage_idx]
        ).astype(np.int32),
        content=pa.concat_arrays([pa.nulls(n_repeats, pa.binary()), content]),
    )


def _build_passage_batch(
    passages: pa.RecordBatch, indices: np.ndarray, skip=0, **columns
) -> pa.RecordBatch:
    """Build a batch of selected passage keys and ``columns``, adding ``skip`` bytes to ``start``."""
    keys = {name: passages[name].to_numpy()[indices] for name in _PASSAGE_KEY}
    return pa.record_batch(
        keys | {"start": (keys["start"] + skip).astype(np.int32)} | columns
    )
