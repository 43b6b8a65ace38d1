"""Flat byte buffers for blocks of texts, and helpers for passing them from Spark to NumPy.

An executor holds several off-heap copies of each Arrow batch, so `map_blocks` and
`map_arrow_partitions` limit batches to 4 MB unless the session already configures a size.
"""

from __future__ import annotations

import ctypes
import re
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from waystation.llm.arrays import iter_blocks, mix64, lengths_to_offsets, concat_ranges

# Bytes of text a task processes at a time. Only a single oversized text makes a block exceed this.
BLOCK_BYTES = 1 << 18

# Per-row overhead: even an empty row uses memory in a block's output.
_BYTES_PER_ROW = 64

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


class TextBuffer(NamedTuple):
    """The concatenated UTF-8 bytes of multiple texts, with their offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow string or binary array, treating nulls as empty texts."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        return TextBuffer(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


class Tokens(NamedTuple):
    """Token byte ranges within a `TextBuffer`, with offsets that group the tokens by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def with_gaps(self, texts: TextBuffer) -> Tokens:
        """Extend each token to the start of the next token or the end of its text."""
        ends = np.roll(self.starts, -1)
        has_tokens = np.diff(self.offsets) > 0
        ends[self.offsets[1:][has_tokens] - 1] = texts.offsets[1:][has_tokens]
        return Tokens(self.starts, ends, self.offsets)


def build_byte_classes(*patterns: bytes) -> np.ndarray:
    """Map each byte to the 1-based index of its first matching pattern, or 0 if none matches."""
    matches = [
        [bool(re.match(p, bytes([byte]))) for byte in range(256)] for p in patterns
    ]
    return np.select(np.array(matches), range(1, len(patterns) + 1)).astype(np.uint8)


NON_SPACE = build_byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


def split(texts: TextBuffer, classes: np.ndarray) -> Tokens:
    """Tokenize texts into maximal runs of one byte class. Class 0 bytes are delimiters."""
    class_ids = np.zeros(len(texts.data) + 2, np.uint8)
    class_ids[1:-1] = np.frombuffer(texts.data.tobytes().translate(classes), np.uint8)
    is_boundary = class_ids[1:] != class_ids[:-1]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    start_indices = np.flatnonzero(class_ids[1:][boundaries])
    starts = boundaries[start_indices]
    return Tokens(
        starts, boundaries[start_indices + 1], np.searchsorted(starts, texts.offsets)
    )


def iter_chunk_ranges(
    data: np.ndarray, classes: np.ndarray, size: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ranges of about ``size`` bytes, splitting only where the byte class changes."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data):
            boundaries = np.flatnonzero(
                np.diff(classes[data[end - 1 : end + _BYTES_PER_ROW]])
            )
            end += int(boundaries[0]) if len(boundaries) else _BYTES_PER_ROW
            if len(boundaries):
                break
        yield start, min(end, len(data))
        start = end


def read_uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each position as one integer, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def token_hashes(texts: TextBuffer, tokens: Tokens) -> np.ndarray:
    """Return a 64-bit hash of each token's bytes."""
    windows = read_uint64_windows(texts.data)

    def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n_remaining = (ends - starts).view(np.uint64)
        return mix64(
            mix64(windows[starts] << (64 - 8 * np.minimum(n_remaining, 8)))
            + n_remaining
        )

    hashes = hash_chunks(tokens.starts, tokens.ends)
    long_tokens = np.flatnonzero(tokens.ends - tokens.starts > 8)
    n_extra_chunks = (tokens.ends[long_tokens] - tokens.starts[long_tokens] - 1) >> 3
    token_idx = np.repeat(long_tokens, n_extra_chunks)
    extra_hashes = hash_chunks(
        tokens.starts[token_idx] + 8 * concat_ranges(1, n_extra_chunks),
        tokens.ends[token_idx],
    )
    np.add.at(hashes, token_idx, extra_hashes)
    return hashes


def to_ascii_lowercase(array: pa.Array) -> TextBuffer:
    """Lowercase ASCII letters only, which preserves byte offsets."""
    return TextBuffer.of(pc.ascii_lower(array))


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unnest(array: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list array, treating nulls as empty lists."""
    return (
        lengths_to_offsets(pc.list_value_length(array).fill_null(0).to_numpy()),
        array.flatten(),
    )


def iter_row_blocks(*columns: pa.Array, size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices whose text bytes and list elements total about ``size``."""
    lengths = np.full(len(columns[0]), _BYTES_PER_ROW)
    for column in columns:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        lengths += length_fn(column).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in iter_blocks(lengths_to_offsets(lengths), size)
    )


def map_blocks(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column | str,
    size=BLOCK_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to size-bounded blocks of text or list columns."""

    def process_blocks(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_row_blocks(*arrays, size=size):
                yield kernel(*(array[row_slice] for array in arrays))
        _release_memory()

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(process_blocks, return_type)(*columns)


def map_arrow_partitions(
    df: DataFrame, kernel: Callable[..., Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from kernel(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _MAX_BATCH_BYTES)


def _release_memory() -> None:
    """Release unused allocator memory so it does not accumulate across stages in a reused worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
