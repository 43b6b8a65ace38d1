"""SentencePiece model loading, and vectorised encoding and decoding of text blocks in a task."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from waystation.llm.arrays import (
    iter_blocks,
    changes,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)
from waystation.llm.suffixes import sort_suffixes
from waystation.llm.texts import (
    TextBuffer,
    make_list_array,
    read_uint64_windows,
    iter_row_blocks,
    unnest,
)

_SPACE_MARK = "▁"
_CHUNK_BYTES = 5 << 19
_CHUNK_IDS = 1 << 18
_INDEXED_BYTES = 1 << 18
_PAIR_CACHE_SIZE = 1 << 19
_FEW_EDGES = 48


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a BPE or unigram model with byte fallback and no text normalisation.

    ``path`` is read on the machine that submits the job, and defaults to ``piece_bpe_32k.model``
    in ``TOKENIZER_DIR``. Raises `ValueError` for unsupported models.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = ModelProto.FromString(Path(path).read_bytes())
    _check_supported(model)
    pieces = []
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            surface = piece.piece.replace(_SPACE_MARK, " ").encode()
        elif piece.type == piece.BYTE:
            surface = bytes([int(piece.piece.strip("<>"), 16)])
        elif piece.type == piece.UNKNOWN:
            surface = model.trainer_spec.unk_surface.encode()
        else:
            surface = b""
        pieces.append(Piece(surface, piece.score, piece.Type.Name(piece.type)))
    is_unigram = model.trainer_spec.model_type == TrainerSpec.UNIGRAM
    return PieceModel(pieces, is_unigram, model.normalizer_spec.add_dummy_prefix)


class Piece(NamedTuple):
    """A vocabulary entry: its decoded bytes, score and kind (NORMAL, BYTE, UNKNOWN or CONTROL)."""

    surface: bytes
    score: float
    kind: str


class PieceModel:
    """A tokenizer over ``pieces``, ordered by id. ``adds_space`` prepends a space to each text."""

    def __init__(self, pieces: list[Piece], is_unigram: bool, adds_space: bool):
        self._is_unigram = is_unigram
        self._adds_space = adds_space
        surfaces, scores, kinds = zip(*pieces)
        self._unknown_id = kinds.index("UNKNOWN")
        byte_ids = [piece_id for piece_id, kind in enumerate(kinds) if kind == "BYTE"]
        self._byte_ids = np.array(sorted(byte_ids, key=surfaces.__getitem__))
        self._scores = np.array(scores)
        # Append an empty sentinel piece to represent the start of a word.
        self._spellings = [
            p.surface.decode() if p.kind == "NORMAL" else "" for p in pieces
        ] + [""]
        self._surfaces = TextBuffer.of(pa.array(surfaces))
        self._lengths = np.diff(self._surfaces.offsets)
        self._searched = np.flatnonzero(
            [bool(spelling) for spelling in self._spellings]
        )
        self._is_character = np.array(
            [len(spelling) == 1 for spelling in self._spellings]
        )
        self._score_of = {
            self._spellings[i]: float(self._scores[i]) for i in self._searched
        }
        self._holds_together = self._byte_pairs_within_pieces()
        self._admissible: dict[int, bool] = {}

    def encode(self, block: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> pa.Array:
        """Encode each text as piece ids, segmenting each distinct word in the block only once.

        A block holding a single text longer than ``chunk_bytes`` is encoded in chunks of about that
        size. No piece can span a chunk boundary, so chunking does not change the ids.
        """
        if len(block) != 1 or len(data := TextBuffer.of(block).data) <= chunk_bytes:
            return self._encode(block, self._adds_space)
        parts = []
        for start, end in self._stretches(data, chunk_bytes):
            chunk = TextBuffer(data, np.array([start, end])).to_arrow()
            parts.append(self._encode(chunk, self._adds_space and start == 0).flatten())
        ids = pa.concat_arrays(parts)
        return make_list_array(np.array([0, len(ids)]), ids)

    def decode(self, block: pa.Array, stretch_ids: int = _CHUNK_IDS) -> pa.Array:
        """Decode each list of ids to bytes. Null and out-of-range ids map to the unknown piece."""
        offsets, all_ids = unnest(block)
        decoded = bytearray()
        byte_offsets = np.zeros(len(offsets), np.int64)
        for start in range(0, len(all_ids), stretch_ids):
            ids = all_ids.slice(start, stretch_ids).fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._lengths)), ids, self._unknown_id
            )
            pieces = TextBuffer.of(self._surfaces.to_arrow().take(ids))
            decoded += pieces.data.tobytes()
            byte_offsets += pieces.offsets[np.clip(offsets - start, 0, len(ids))]
        texts = TextBuffer(np.frombuffer(decoded, np.uint8), byte_offsets).to_arrow()
        if not self._adds_space:
            return texts
        without_first_byte = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), without_first_byte, texts)

    def _stretches(self, data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Yield ranges of ``size`` bytes, extended to avoid splitting a piece or a space marker."""
        unsplittable = self._holds_together.copy()
        space_marker = _SPACE_MARK.encode()
        unsplittable[:, space_marker[0]] = unsplittable[space_marker[-1], :] = True
        start = 0
        while start < len(data):
            end = min(start + size, len(data))
            while end < len(data) and unsplittable[data[end - 1], data[end]]:
                end += 1
            yield start, end
            start = end

    def _encode(self, block: pa.Array, adds_space: bool) -> pa.Array:
        parts = [
            self._words(block[rows], adds_space) for rows in iter_row_blocks(block)
        ]
        words = pa.concat_arrays([part.flatten() for part in parts]).dictionary_encode()
        distinct_words = words.dictionary
        segmented = pa.concat_arrays(
            [pa.array([], pa.list_(pa.int32()))]
            + [
                self._segment(TextBuffer.of(distinct_words[start:end]))
                for start, end in iter_blocks(
                    TextBuffer.of(distinct_words).offsets, _INDEXED_BYTES
                )
            ]
        )
        id_offsets, ids = unnest(segmented.take(words.indices))
        n_words = np.concatenate([part.value_lengths() for part in parts])
        return make_list_array(id_offsets[lengths_to_offsets(n_words)], ids)

    def _words(self, block: pa.Array, adds_space: bool) -> pa.Array:
        """Pre-tokenize each text by splitting at every boundary that no piece can span."""
        data, offsets = TextBuffer.of(pc.replace_substring(block, _SPACE_MARK, " "))
        if adds_space:
            is_nonempty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
            offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._holds_together.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return make_list_array(
            np.searchsorted(boundaries, offsets),
            TextBuffer(data, boundaries).to_arrow(),
        )

    def _segment(self, words: TextBuffer) -> pa.Array:
        """Return each word's piece ids by backtracking along its best path through the lattice."""
        last_piece = self._relax(words, *self._edges(words))
        on_path = np.zeros(len(words.data) + 1, bool)
        positions = words.offsets[1:]
        word_starts = words.offsets[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions, word_starts = (
                positions[positions > word_starts],
                word_starts[positions > word_starts],
            )
        ends = np.flatnonzero(on_path)
        offsets = np.searchsorted(ends, words.offsets, "right")
        return make_list_array(offsets, last_piece[ends].astype(np.int32))

    def _edges(self, words: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice edges: the start and id of every piece match and byte fallback."""
        # Terminate each word with a byte that no piece contains, so matches cannot span words.
        text = np.insert(words.data, words.offsets[1:], 0xFF)
        offsets = words.offsets + np.arange(len(words.offsets))
        suffix_array, _ = sort_suffixes(text, offsets, depth=self._lengths.max())
        low, high = self._occurrences(text, suffix_array)
        position_in_words = concat_ranges(words.offsets[:-1], np.diff(offsets))[
            suffix_array
        ]
        starts = position_in_words[concat_ranges(low, high - low)]
        ids = np.repeat(self._searched, high - low)

        is_character = self._is_character[ids]
        is_unknown = np.ones(len(words.data), bool)
        is_unknown[
            concat_ranges(starts[is_character], self._lengths[ids[is_character]])
        ] = False
        fallback_starts = np.flatnonzero(is_unknown)
        return np.append(starts, fallback_starts), np.append(
            ids, self._byte_ids[words.data[fallback_starts]]
        )

    def _occurrences(
        self, text: np.ndarray, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each piece's range in the suffix array by binary search, eight bytes at a time."""
        text_keys = read_uint64_windows(text, ">")
        piece_keys = read_uint64_windows(self._surfaces.data, ">")
        starts = self._surfaces.offsets[self._searched]
        lengths = self._lengths[self._searched]
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(suffix_array))
        for offset in range(0, lengths.max(initial=0), 8):
            active = np.flatnonzero((lengths > offset) & (low < high))
            unused_bits = (8 * np.maximum(offset + 8 - lengths[active], 0)).view(
                np.uint64
            )
            min_keys = piece_keys[starts[active] + offset] >> unused_bits << unused_bits
            bounds = np.array([min_keys, min_keys + (np.uint64(1) << unused_bits)])
            if offset == 0:
                ranges = np.searchsorted(
                    text_keys[suffix_array].astype(np.uint64), bounds
                )
            else:
                ranges = [
                    _bisect(
                        text_keys[offset:], suffix_array, b, low[active], high[active]
                    )
                    for b in bounds
                ]
            low[active], high[active] = ranges
        return low, high

    def _relax(
        self, words: TextBuffer, starts: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Run the Viterbi forward pass, returning the last piece on the best path to each position.

        Edges are sorted by start offset within their word, so each step is vectorised across words.
        In a unigram model an edge adds its piece's score. In a BPE model an edge is valid only if it
        can follow the previous piece, which leaves exactly one path: the one BPE merging produces.
        """
        depth = concat_ranges(0, np.diff(words.offsets))[starts]
        by_position = stable_argsort(depth)
        starts, ids, depth = starts[by_position], ids[by_position], depth[by_position]
        ends = starts + self._lengths[ids]
        best_score = np.full(len(words.data) + 1, -np.inf)
        last_piece = np.full(len(best_score), len(self._spellings) - 1)
        # No piece ends at position 0, so it can serve as the start node for every word.
        best_score[0], starts = 0, starts * (depth > 0)
        step_offsets = np.append(np.flatnonzero(changes(depth)), len(depth))
        n_vector_steps = (
            np.flatnonzero(np.diff(step_offsets) > _FEW_EDGES).max(initial=-1) + 1
        )
        for start, end in pairwise(step_offsets[: n_vector_steps + 1]):
            source = starts[start:end]
            target = ends[start:end]
            piece = ids[start:end]
            if self._is_unigram:
                path_score = best_score[source] + self._scores[piece]
            else:
                unreached = np.flatnonzero(best_score[target] < 0)
                source = source[unreached]
                target = target[unreached]
                piece = piece[unreached]
                path_score = np.where(
                    self._may_follow(last_piece[source], piece), 0, -np.inf
                )
            improved = np.flatnonzero(path_score > best_score[target])
            best_score[target[improved]], last_piece[target[improved]] = (
                path_score[improved],
                piece[improved],
            )
        # The tails of the longest words have few edges per step, so a scalar loop is faster.
        for source, target, piece in zip(
            *(array[step_offsets[n_vector_steps] :] for array in (starts, ends, ids))
        ):
            if self._is_unigram:
                if (
                    path_score := best_score[source] + self._scores[piece]
                ) > best_score[target]:
                    best_score[target], last_piece[target] = path_score, piece
            elif best_score[target] < 0 and self._is_admissible(
                int(last_piece[source] << 32 | piece)
            ):
                best_score[target], last_piece[target] = 0, piece
        return last_piece

    def _may_follow(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = pa.array(left_ids << 32 | right_ids).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy().tolist()
        if len(self._admissible) > _PAIR_CACHE_SIZE:
            self._admissible.clear()
        for pair in set(distinct_pairs).difference(self._admissible):
            self._is_admissible(pair)
        is_admissible = np.fromiter(
            map(self._admissible.get, distinct_pairs), bool, len(distinct_pairs)
        )
        return is_admissible[pairs.indices.to_numpy()]

    def _is_admissible(self, pair: int) -> bool:
        if pair not in self._admissible:
            self._admissible[pair] = self._merge_apart(*divmod(pair, 1 << 32))
        return self._admissible[pair]

    def _merge_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE-encoding two concatenated pieces reproduces exactly those pieces."""
        expected = [
            self._spellings[piece_id]
            for piece_id in (left_id, right_id)
            if self._spellings[piece_id]
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            scores = [
                self._score_of.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            merge_index = scores.index(max(scores))
            if scores[merge_index] == -np.inf:
                break
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == expected

    def _byte_pairs_within_pieces(self) -> np.ndarray:
        """Build a lookup table of the byte pairs that can occur inside a piece or UTF-8 character."""
        pair_starts = concat_ranges(
            self._surfaces.offsets[self._searched], self._lengths[self._searched] - 1
        )
        unsplittable = np.zeros((256, 256), bool)
        unsplittable[
            self._surfaces.data[pair_starts], self._surfaces.data[pair_starts + 1]
        ] = True
        unsplittable[:, 0x80:0xC0] = True
        return unsplittable


def _bisect(
    keys: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array range whose key is at least the target."""
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = keys[suffix_array[middle]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
    return low


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or not trainer.byte_fallback
    ):
        raise ValueError("the model must be a unigram or BPE model with byte fallback")
    if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
        raise ValueError("the model must not normalise texts")
    if trainer.treat_whitespace_as_suffix or not normalizer.escape_whitespaces:
        raise ValueError("the model must mark spaces at the start of pieces")
    if any(piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in model.pieces):
        raise ValueError("the model must have no user-defined or unused pieces")
