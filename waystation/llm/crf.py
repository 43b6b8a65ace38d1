"""A linear-chain conditional random field that tags each word as 0 or 1."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from waystation.llm.arrays import lengths_to_offsets, concat_ranges
from waystation.llm.texts import TextBuffer, Tokens, token_hashes
from waystation.llm.training import optimize_adam

FEATURES_PER_WORD = 4

_SLOT_BITS = 22
_STEM_BYTES = 5
_SEQUENCES_PER_BATCH = 512
# L2 penalties for the word, stem, previous-word and next-word feature weights.
_PENALTIES = np.array([0.01, 3.0, 1.0, 1.0])


class CRFTagger(NamedTuple):
    """CRF parameters: ``weights`` score tag 1 for the features in ``slots``, and
    ``transitions[a, b]`` scores tag b after tag a. Each sequence starts from an implicit tag 0.
    """

    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def weight_table(self) -> np.ndarray:
        """Return a dense weight lookup table, indexed by the slots from `extract_word_features`."""
        table = np.zeros(FEATURES_PER_WORD << _SLOT_BITS, np.float16)
        table[self.slots] = self.weights
        return table


def extract_word_features(texts: TextBuffer, words: Tokens) -> np.ndarray:
    """Return four rows of hashed feature slots: word, stem, previous word and next word."""
    stems = words._replace(ends=np.minimum(words.ends, words.starts + _STEM_BYTES))
    word_slots, stem_slots = (
        token_hashes(texts, tokens) >> (64 - _SLOT_BITS) for tokens in (words, stems)
    )
    features = np.array(
        [word_slots, stem_slots, np.roll(word_slots, 1), np.roll(word_slots, -1)],
        np.int32,
    )
    starts = _sequence_starts(words.offsets)
    features[2, starts] = features[3, starts - 1] = 0
    features += np.arange(len(features), dtype=np.int32)[:, None] << _SLOT_BITS
    return features


def iter_chunk_features(
    chunks: Iterable[tuple[TextBuffer, Tokens]],
) -> Iterator[np.ndarray]:
    """Yield `extract_word_features` for consecutive chunks of one text, skipping those without words.

    Previous-word and next-word features are carried across chunk boundaries.
    """
    chunk_features = (
        extract_word_features(texts, words)
        for texts, words in chunks
        if len(words.starts)
    )
    for features, next_features in pairwise(chain(chunk_features, [None])):
        if next_features is not None:
            next_features[2, 0] += features[0, -1]
            features[3, -1] += next_features[0, 0]
        yield features


def pairwise_marginals(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return marginals where ``[a, b, i]`` is the probability of tags a, b at words i - 1, i.

    ``scores`` are the emission scores for tag 1. Forward and backward messages are cumulative
    products of the words' 2x2 potentials. The potential of a sequence's first word ignores the
    previous tag, so a single pass over all words handles every sequence, regardless of length.
    """
    potentials = np.exp(transitions)[:, :, None] * [
        np.ones(len(scores)),
        np.exp(scores),
    ]
    starts = _sequence_starts(offsets)
    potentials[1, :, starts] = potentials[0, :, starts]
    forward, backward = np.ones((2, 2, len(scores)))
    forward[:, 1:] = _prefix_products(potentials[:, :, :-1])
    forward[1, starts] = 0
    forward[0, starts] = 1
    backward[:, -2::-1] = _prefix_products(potentials.transpose(1, 0, 2)[:, :, :0:-1])
    potentials *= forward[:, None]
    potentials *= backward
    potentials /= potentials.sum(axis=(0, 1))
    return potentials


def chunked_marginals(
    score_chunks: list[np.ndarray], transitions: np.ndarray
) -> np.ndarray:
    """Return the exact probability of tag 1 for each word of one sequence with chunked scores.

    A chunk's left context acts as a shift of its first word's score, and its right context as a
    shift of its last word's score. A forward and a backward pass propagate these log odds.
    """
    transition_potentials = np.exp(transitions)
    start_log_odds = transitions[0, 1] - transitions[0, 0]

    def compute_tag_probs(
        scores: np.ndarray, left_log_odds: float, right_log_odds: float
    ) -> np.ndarray:
        shifted = scores.copy()
        shifted[0] += left_log_odds - start_log_odds
        shifted[-1] += right_log_odds
        return pairwise_marginals(shifted, np.array([0, len(scores)]), transitions).sum(
            axis=0
        )

    def log_odds(weights: np.ndarray) -> float:
        return np.log(weights[1] / weights[0])

    forward_log_odds = [start_log_odds]
    for scores in score_chunks[:-1]:
        forward_log_odds.append(
            log_odds(
                compute_tag_probs(scores, forward_log_odds[-1], 0)[:, -1]
                @ transition_potentials
            )
        )
    marginals, right_log_odds = np.empty(end := sum(map(len, score_chunks))), 0.0
    for scores, left_log_odds in zip(
        reversed(score_chunks), reversed(forward_log_odds)
    ):
        tag_probs = compute_tag_probs(scores, left_log_odds, right_log_odds)
        marginals[end - len(scores) : end] = tag_probs[1]
        end, right_log_odds = end - len(scores), log_odds(
            transition_potentials @ (tag_probs[:, 0] / [1, np.exp(left_log_odds)])
        )
    return marginals


def fit_tagger(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> CRFTagger:
    """Fit a tagger by maximising the L2-regularised likelihood over mini-batches of sequences."""
    is_used = np.zeros(FEATURES_PER_WORD << _SLOT_BITS, bool)
    # Features that never occur on a word with tag 1 keep a weight of 0.
    is_used[features[:, tags == 1]] = True
    slots = np.flatnonzero(is_used)
    weight_indices = np.full(features.shape, len(slots), np.int32)
    weight_indices[is_used[features]] = np.searchsorted(
        slots, features[is_used[features]]
    )
    weights = np.zeros(len(slots))
    transitions = np.array([[0.0, -8.0], [0.0, -8.0]])
    if not len(slots):
        return CRFTagger(slots, weights, transitions)
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    batch_size = min(_SEQUENCES_PER_BATCH, len(lengths))
    penalties = _PENALTIES[slots >> _SLOT_BITS]

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.choice(len(lengths), batch_size, replace=False)
        word_indices = concat_ranges(offsets[batch], lengths[batch])
        batch_offsets = lengths_to_offsets(lengths[batch])
        batch_features = weight_indices[:, word_indices]
        batch_tags = tags[word_indices]
        marginals = pairwise_marginals(
            np.append(weights, 0)[batch_features].sum(axis=0),
            batch_offsets,
            transitions,
        )
        previous_tags = np.roll(batch_tags, 1)
        previous_tags[_sequence_starts(batch_offsets)] = 0
        observed_counts = np.bincount(
            2 * previous_tags + batch_tags, minlength=4
        ).reshape(2, 2)
        errors = np.tile(marginals[:, 1].sum(axis=0) - batch_tags, len(batch_features))
        weight_gradients = np.bincount(batch_features.ravel(), errors, len(slots) + 1)[
            :-1
        ]
        scale = len(lengths) / batch_size
        return [
            scale * weight_gradients + penalties * weights,
            scale * (marginals.sum(axis=2) - observed_counts),
        ]

    optimize_adam(
        [weights, transitions], compute_gradients, n_steps=400, rate=0.3, damping=0.1
    )
    return CRFTagger(slots, weights, transitions)


def _sequence_starts(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the vector (1, 1) times each prefix product of the matrices, normalised to sum to 1.

    Multiplying adjacent pairs halves the problem at each recursion, avoiding a loop over words.
    """
    vectors = np.ones((2, matrices.shape[2] + 1))
    even = matrices[:, :, 0::2]
    odd = matrices[:, :, 1::2]
    if n_pairs := odd.shape[2]:
        pair_products = even[:, :1, :n_pairs] * odd[0] + even[:, 1:, :n_pairs] * odd[1]
        vectors[:, 2::2] = _prefix_products(
            pair_products / pair_products.sum(axis=(0, 1))
        )
    unnormalised = vectors[0, :-1:2] * even[0] + vectors[1, :-1:2] * even[1]
    vectors[:, 1::2] = unnormalised / unnormalised.sum(axis=0)
    return vectors[:, 1:]
