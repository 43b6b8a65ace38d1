"""Long ProbMinHash sketches for the few texts that short LSH bands cannot tell from duplicates.

Pages generated from the same template are about 50% similar, so each collides with most of the
others in some short band. A long sketch filters out these false positives without reading the
texts, and its registers form longer bands in which such pages rarely collide.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from waystation.llm.arrays import hash_pairs
from waystation.llm.probminhash import compute_signatures, weighted_shingles
from waystation.llm.texts import TextBuffer, make_list_array, map_blocks

NUM_REGISTERS = 1024

_KEYS_PER_BATCH = 1 << 18
# Allowed false negative rate: the probability that a pair at the threshold shares no long band.
_MISS_RATE = 5e-5


def compute_long_sketch(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's sketch of `NUM_REGISTERS` registers, each truncated to one byte."""

    def compute_sketches(block: pa.Array) -> pa.Array:
        registers = compute_signatures(
            weighted_shingles(block, shingle_words), NUM_REGISTERS
        )
        packed = TextBuffer(
            registers.astype(np.uint8).ravel(),
            np.arange(len(block) + 1) * NUM_REGISTERS,
        )
        return packed.to_arrow().cast(pa.binary())

    return map_blocks(compute_sketches, "binary", text, size=1 << 16)


def may_reach_threshold(
    left_sketch: Column | str, right_sketch: Column | str, threshold: float
) -> Column:
    """Check whether the estimated similarity is at least ``threshold`` minus five standard errors."""

    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_to_register_matrix(left) == _to_register_matrix(right)).mean(axis=1)
        )

    return map_blocks(
        estimate_similarity, "double", left_sketch, right_sketch
    ) >= threshold - 5 * _standard_error(threshold)


def long_band_keys(sketch: Column | str, band_size: int, threshold: float) -> Column:
    """Return LSH keys for enough ``band_size``-register bands that duplicates almost always collide."""
    collision_probability = (threshold - _standard_error(threshold)) ** band_size
    n_bands = math.ceil(-math.log(_MISS_RATE) / collision_probability)

    def hash_bands(block: pa.Array) -> pa.Array:
        registers = _to_register_matrix(block)
        rng = np.random.default_rng(band_size)
        seeds = np.tile(
            rng.integers(2**63, size=n_bands, dtype=np.uint64), (len(block), 1)
        )
        sampled_registers = (
            registers[:, rng.integers(NUM_REGISTERS, size=n_bands)]
            for _ in range(band_size)
        )
        band_hashes = reduce(hash_pairs, sampled_registers, seeds)
        return make_list_array(
            np.arange(len(block) + 1) * n_bands, band_hashes.ravel().view(np.int64)
        )

    return map_blocks(
        hash_bands,
        "array<long>",
        sketch,
        size=NUM_REGISTERS * _KEYS_PER_BATCH // n_bands,
    )


def _to_register_matrix(sketches: pa.Array) -> np.ndarray:
    return TextBuffer.of(sketches).data.reshape(-1, NUM_REGISTERS)


def _standard_error(similarity: float) -> float:
    return math.sqrt(similarity * (1 - similarity) / NUM_REGISTERS)
