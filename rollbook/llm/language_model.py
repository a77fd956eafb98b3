"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Every history seen in training is a state, and every n-gram is an arc from its history. A failure arc leads from each
state to its history without the oldest word. The full automaton grows with the corpus and is never materialized: each
block of texts builds only the part reachable from its own words, using exact counts over all training texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rollbook.llm.arrays import (
    lengths_to_offsets,
    extend_hashes,
    factorize,
    concat_ranges,
    segment_sums,
)
from rollbook.llm.blocks import Block, WordBlocks

_ROOT_STATE = 0

# End-of-text token. It also serves as the history of the next text's first word.
_END_TOKEN = 0

# Number of tokens scored by each lane of the vectorized traversal.
_LANE_TOKENS = 64


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002): a Dirichlet prior whose mass grows with the history count.

    ``P(w | h) = (c(hw) + m P(w | shorter h)) / (c(h) + m)`` with ``m = prior + ratio * c(h)``. The empty history uses
    add-one smoothing over the known tokens and an "unknown" token. The probabilities given any history sum to 1.
    """

    prior: float = 50.0
    ratio: float = 1.0

    def __post_init__(self) -> None:
        if self.prior <= 0 or self.ratio < 0:
            raise ValueError(
                "Smoothing needs a prior above 0 and a ratio of at least 0."
            )

    def mass(self, history_counts: np.ndarray) -> np.ndarray:
        return self.prior + self.ratio * history_counts


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return the log10 probability of every text.

    To score one corpus with a model trained on another, union them and hold out the first. A text's tokens are its
    words plus an end token, so a null or empty text has one token. Duplicate rows are counted and scored once per
    occurrence. With no training rows, every score is 0. A null ``held_out`` is treated as false.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (under the add-one unigram model) and ``score``.
    """
    if order < 1:
        raise ValueError("A language model needs an order of at least 1.")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    blocks = WordBlocks(docs.select("doc_id", is_held_out.alias("held_out"), "text"))
    counts = [
        blocks.count(partial(_count_ngrams, order=length))
        for length in range(1, order + 1)
    ]
    n_train_tokens, vocab_size = (
        value or 0 for value in counts[0].agg(F.sum("added"), F.sum("counted")).first()
    )

    def score_block(block: Block, *ngram_counts: np.ndarray) -> dict[str, np.ndarray]:
        stream = _TokenStream(block)
        unigram_probs = (ngram_counts[0] + 1) / (n_train_tokens + vocab_size + 1)
        log_probs = _build_automaton(
            stream, unigram_probs, ngram_counts, smoothing
        ).traverse(stream.tokens)
        return {
            "n_tokens": stream.lengths,
            "n_known": segment_sums(ngram_counts[0][stream.tokens] > 0, stream.bounds),
            "train_tokens": np.full(len(stream.lengths), n_train_tokens),
            "base_score": segment_sums(
                np.log10(unigram_probs)[stream.tokens], stream.bounds
            ),
            "score": segment_sums(log_probs, stream.bounds),
        }

    return blocks.apply(
        score_block,
        counts,
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Arcs keyed by ``state * n_labels + label``, with one failure arc per state. The root has an arc per label."""

    order: int
    n_labels: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute each token's log10 probability in one left-to-right pass. The last token must be an end token.

        The stream is split into lanes that advance in lockstep. A state depends on at most ``order - 1`` tokens, so
        each lane starts that many tokens early to reach its own first token in the correct state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        step_weights = []
        for offset in range(1 - self.order, _LANE_TOKENS):
            states, weights = self.step(
                states, tokens.take(lane_starts + offset, mode="wrap")
            )
            step_weights.append(weights)
        return np.stack(step_weights[self.order - 1 :], axis=1).ravel()[: len(tokens)]

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow failure arcs from each state until an arc matches the label, then follow that arc."""
        states, weights = states.copy(), np.zeros(len(states))
        arcs = np.empty(len(states), np.int64)
        pending = np.arange(len(states))
        while len(pending):
            arcs[pending] = self.arcs.get_indexer(
                states[pending] * self.n_labels + labels[pending]
            )
            pending = pending[arcs[pending] < 0]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return self.arc_targets[arcs], weights + self.arc_weights[arcs]


class _TokenStream:
    """A block's texts concatenated into one token sequence, with token IDs assigned in hash order."""

    def __init__(self, block: Block):
        self.hashes = np.insert(block.vocabulary, _END_TOKEN, 0)
        self.tokens = np.insert(block.words + 1, block.bounds[1:], _END_TOKEN)
        self.lengths = np.diff(block.bounds) + 1
        self.bounds = lengths_to_offsets(self.lengths)

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams within each text, for n from 2 through ``order``."""
        positions_in_text = concat_ranges(0, self.lengths)
        hashes = token_hashes = self.hashes[self.tokens]
        for length in range(2, order + 1):
            hashes = extend_hashes(np.roll(hashes, 1), token_hashes)
            positions = np.flatnonzero(positions_in_text >= length - 2)
            yield positions, hashes[positions]


def _count_ngrams(block: Block, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of length ``order`` and their counts in the block's training texts."""
    stream = _TokenStream(block)
    is_training = np.repeat(~block.rows["held_out"].to_numpy(), stream.lengths)
    if order == 1:
        return stream.hashes, np.bincount(
            stream.tokens[is_training], minlength=len(stream.hashes)
        )
    *_, (positions, hashes) = stream.ngrams(order)
    keys, ngram_ids = np.unique(hashes, return_inverse=True)
    return keys, np.bincount(ngram_ids[is_training[positions]], minlength=len(keys))


def _build_automaton(
    stream: _TokenStream,
    unigram_probs: np.ndarray,
    ngram_counts: Sequence[np.ndarray],
    smoothing: Smoothing,
) -> BackoffAutomaton:
    """Build an automaton with an arc for every token and for each longer n-gram of the stream seen in training.

    Arc ``a`` leads to state ``a + 1``, its own n-gram, unless that n-gram is too long for a history or ends the text.
    """
    order = len(ngram_counts)
    n_labels = len(unigram_probs)
    labels = np.arange(n_labels)
    counts = ngram_counts[0]
    probabilities = unigram_probs
    histories = suffixes = np.full(n_labels, _ROOT_STATE)
    state_at, n_states = stream.tokens + 1, 1
    for (positions, hashes), train_counts in zip(
        stream.ngrams(order), ngram_counts[1:]
    ):
        _, unique_indices, ngram_ids = factorize(hashes)
        seen = train_counts > 0
        ends = positions[unique_indices[seen]]
        history = state_at[ends - 1]
        suffix = state_at[ends]
        mass = smoothing.mass(counts[history - 1])
        probability = (train_counts[seen] + mass * probabilities[suffix - 1]) / (
            counts[history - 1] + mass
        )

        n_states = len(labels) + 1
        state_at[positions] = (len(labels) + np.cumsum(seen))[ngram_ids]
        labels = np.append(labels, stream.tokens[ends])
        counts = np.append(counts, train_counts[seen])
        histories = np.append(histories, history)
        suffixes = np.append(suffixes, suffix)
        probabilities = np.append(probabilities, probability)

    targets = np.append(np.arange(1, n_states), suffixes[n_states - 1 :])
    targets[labels == _END_TOKEN] = targets[_END_TOKEN]
    state_counts = counts[: n_states - 1]
    backoff = smoothing.mass(state_counts) / (
        state_counts + smoothing.mass(state_counts)
    )
    return BackoffAutomaton(
        order=order,
        n_labels=n_labels,
        arcs=pd.Index(histories * n_labels + labels),
        arc_weights=np.log10(probabilities),
        arc_targets=targets,
        failure_weights=np.append(0.0, np.log10(backoff)),
        failure_targets=np.append(_ROOT_STATE, suffixes[: n_states - 1]),
    )
