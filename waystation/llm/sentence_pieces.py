"""SentencePiece encoding and decoding for DataFrames."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from waystation.llm.frames import expand_struct
from waystation.llm.piece_model import PieceModel
from waystation.llm.texts import (
    TextBuffer,
    map_blocks,
    make_struct_array,
    iter_row_blocks,
)

# Larger blocks contain more duplicate words, which are segmented only once. Encoding uses about
# 20x the block size in memory.
_BLOCK_BYTES = 5 << 19


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    The distinct words in each block of texts are concatenated and suffix-sorted. A binary search
    finds all occurrences of each piece, which are sorted by position and relaxed as lattice edges.
    The ids match the SentencePiece library's output, without BOS or EOS tokens. As in the library,
    U+2581 is treated as a space, which is the only case where a text does not round-trip.

    Null or empty texts produce no ids and count as a successful round trip. Texts are encoded
    independently and without truncation, so identical texts get identical ids. Ties between merges
    are broken leftmost first. Empty input produces empty output.
    """

    def encode_block(block: pa.Array) -> pa.Array:
        ids = model.encode(block)
        texts = TextBuffer.of(block).to_arrow()
        round_trips = [
            pc.equal(model.decode(ids[rows]), texts[rows])
            for rows in iter_row_blocks(ids)
        ]
        return make_struct_array(
            token_ids=ids,
            n_tokens=ids.value_lengths(),
            round_trips=pa.concat_arrays(round_trips),
        )

    schema = "token_ids array<int>, n_tokens long, round_trips boolean"
    return expand_struct(
        docs, map_blocks(encode_block, schema, "text", size=_BLOCK_BYTES)
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null or empty arrays and BOS/EOS tokens decode to the empty string. Null or out-of-vocabulary
    ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD. Arrays are decoded
    independently and without truncation, so duplicate rows get the same text. An existing ``text``
    column is overwritten. Empty input produces empty output.
    """
    decoded_bytes = map_blocks(lambda block: model.decode(block), "binary", "token_ids")
    return encoded.withColumn("text", make_valid_utf8(decoded_bytes.cast("string")))


def encoded_length(text: Column | str, model: PieceModel) -> Column:
    """Return the token count `encode` would produce, without transferring the ids to the JVM."""
    return map_blocks(
        lambda block: model.encode(block).value_lengths(),
        "long",
        text,
        size=_BLOCK_BYTES,
    )
