"""Sum over all subword segmentations of words under a fixed vocabulary, without enumerating them."""

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from rollbook.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)


class PieceVocabulary:
    """A byte trie of subword pieces. A leading space marks the start of a word, and every single byte is a piece."""

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = sorted(
            {
                *single_bytes,
                *(piece for piece in pieces if piece and b" " not in piece[1:]),
            }
        )
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        self._branches = pd.Index(list(children))
        self._piece_at = np.full(len(children) + 1, -1)
        self._piece_at[terminal_nodes] = np.arange(len(self.pieces))

    @classmethod
    def from_sentencepiece(cls, path: Path | str) -> "PieceVocabulary":
        """Load the non-special pieces of a SentencePiece model, ignoring its scores and merges."""
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = model.is_control, model.is_unknown, model.is_byte
        piece_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        return cls(
            model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
            for i in piece_ids
        )

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, inclusive end offset and piece ID of every piece occurrence in ``data``."""
        padded = np.append(data, np.uint8(ord(" ")))
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            nodes = (
                self._branches.get_indexer(nodes << 8 | padded[starts + len(matches)])
                + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            piece_ids = self._piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (starts[terminal], starts[terminal] + len(matches), piece_ids[terminal])
            )
        return tuple(map(np.concatenate, zip(*matches)))


class Lattice:
    """Segmentation lattices for one or more space-prefixed words: a node per byte boundary and an edge per piece."""

    def __init__(
        self, vocabulary: PieceVocabulary, data: np.ndarray, lengths: np.ndarray
    ):
        starts, ends, self.pieces = vocabulary.occurrences(data)
        self.words = segment_ids(lengths)[starts]
        self._sources, self._targets = starts + self.words, ends + self.words + 1
        self._depths = concat_ranges(0, lengths + 1)
        node_offsets = lengths_to_offsets(lengths + 1)
        self._entries = node_offsets[:-1]
        self._exits = node_offsets[1:] - 1

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Marginalize over all segmentations with the forward algorithm, per word and column of piece probabilities."""
        return self._sweep(log_probabilities, self.pieces, backward=False)[self._exits]

    def edge_posteriors(self, log_weights: np.ndarray) -> np.ndarray:
        """Compute the probability that each edge is in its word's segmentation with the forward-backward algorithm."""
        edges = np.arange(len(log_weights))
        alpha, beta = (
            self._sweep(log_weights, edges, backward) for backward in (False, True)
        )
        return np.exp(
            alpha[self._sources]
            + log_weights
            + beta[self._targets]
            - alpha[self._exits][self.words]
        )

    def _sweep(
        self, log_weights: np.ndarray, weight_indices: np.ndarray, backward: bool
    ) -> np.ndarray:
        """Sum the weights of all paths to each node in log space, one depth at a time, vectorized across words."""
        sources, targets = (
            (self._targets, self._sources)
            if backward
            else (self._sources, self._targets)
        )
        depths = -self._depths[targets] if backward else self._depths[targets]
        order = np.argsort(depths * len(self._depths) + targets)
        totals = np.zeros(
            (len(self._depths), *log_weights.shape[1:]), log_weights.dtype
        )
        for edges in np.split(order, run_offsets(depths[order])[1:-1]):
            nodes = targets[edges]
            run_starts = run_offsets(nodes)[:-1]
            incoming = totals.take(sources[edges], axis=0) + log_weights.take(
                weight_indices[edges], axis=0
            )
            totals[nodes[run_starts]] = np.logaddexp.reduceat(incoming, run_starts)
        return totals
