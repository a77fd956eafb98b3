"""BM25 inverted index that uses block-max WAND to retrieve all entries meeting a per-entry score threshold.

Blocks are fixed ranges of entry ids, as in Dimopoulos, Nepomnyachiy and Suel (2013). This lets a batch of queries sum
block maxima and prune blocks in one vectorized step, then advance all cursors in lockstep.
"""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    slice_by_weight,
    segment_sums,
)

_K1, _B = 1.2, 0.75
_ENTRIES_PER_BLOCK = 8
_CELLS_PER_BATCH = 250_000

# Weights are normalized by their entry's threshold, so the cutoff is 1 minus a floating-point tolerance.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-7


class BlockMaxIndex:
    """Index built from the entries' concatenated ``terms`` (dense 0-based ids) and their ``lengths``.

    An entry's threshold is its minimum score over all windows of ``window_sizes`` consecutive terms, so a query that
    contains any such window is guaranteed to retrieve it.
    """

    def __init__(
        self, terms: np.ndarray, lengths: np.ndarray, window_sizes: np.ndarray
    ):
        self._n_entries = len(lengths)
        self._n_blocks = -(-len(lengths) // _ENTRIES_PER_BLOCK)
        self._postings, posting_ids, term_freqs = np.unique(
            terms * self._n_entries + segment_ids(lengths),
            return_inverse=True,
            return_counts=True,
        )
        posting_terms, self._entries = np.divmod(self._postings, self._n_entries)
        doc_freqs = np.bincount(posting_terms)[posting_terms]
        idf = np.log(1 + (self._n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        saturation = _K1 * (1 - _B + _B * lengths[self._entries] / lengths.mean())
        weights = idf * term_freqs * (_K1 + 1) / (term_freqs + saturation)
        self.thresholds = _min_window_scores(
            weights, posting_ids, lengths, window_sizes
        )
        self._shares = weights / self.thresholds[self._entries]

        # A segment holds the postings of one term in one block.
        self._segment_bounds = run_offsets(
            posting_terms * self._n_blocks + self._entries // _ENTRIES_PER_BLOCK
        )
        segment_starts = self._segment_bounds[:-1]
        self._segment_blocks = self._entries[segment_starts] // _ENTRIES_PER_BLOCK
        self._block_maxima = np.maximum.reduceat(self._shares, segment_starts)
        self._term_segments = run_offsets(posting_terms[segment_starts])

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query, entry and BM25 score of each hit. Expects distinct (query, term) pairs sorted by query."""
        offsets = run_offsets(queries)
        n_segments = np.diff(self._term_segments)[terms]
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        segments_per_query = segment_sums(n_segments, offsets)
        for batch in slice_by_weight(
            segments_per_query + self._n_blocks, _CELLS_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            segments = concat_ranges(
                self._term_segments[terms[term_slice]], n_segments[term_slice]
            )
            cells = (
                segment_ids(segments_per_query[batch]) * self._n_blocks
                + self._segment_blocks[segments]
            )
            is_candidate = (
                np.bincount(cells, self._block_maxima[segments])
                >= _THRESHOLD_TOLERANCE_FACTOR
            )[cells]
            for hit_cells, entries, normalized_scores in self._wand(
                cells[is_candidate], segments[is_candidate]
            ):
                hit_queries = queries[
                    offsets[batch.start + hit_cells // self._n_blocks]
                ]
                hits.append(
                    (hit_queries, entries, normalized_scores * self.thresholds[entries])
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _wand(
        self, cells: np.ndarray, segments: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run WAND on each cell, a (query, block) pair with one cursor per segment.

        With cursors sorted by entry, the pivot is the first entry where the cumulative block maxima reach the
        threshold. No earlier entry can be a hit. The pivot is scored only once all preceding cursors have reached it.
        """
        cursors = self._segment_bounds[segments]
        while len(cells):
            order = np.argsort(cells * self._n_entries + self._entries[cursors])
            cells = cells[order]
            segments = segments[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            maxima = self._block_maxima[segments]
            offsets = run_offsets(cells)
            starts = offsets[:-1]
            cell_indices = segment_ids(np.diff(offsets))
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= (upper_bounds - maxima)[starts][cell_indices]
            pivots = np.minimum.reduceat(
                np.where(
                    upper_bounds >= _THRESHOLD_TOLERANCE_FACTOR,
                    entries,
                    self._n_entries,
                ),
                starts,
            )

            is_aligned = entries[starts] == pivots
            normalized_scores = segment_sums(
                self._shares[cursors] * (entries == pivots[cell_indices]), offsets
            )
            is_hit = is_aligned & (normalized_scores >= _THRESHOLD_TOLERANCE_FACTOR)
            yield cells[starts[is_hit]], pivots[is_hit], normalized_scores[is_hit]

            skips = (pivots + is_aligned)[cell_indices] - entries
            to_advance = np.flatnonzero(
                (skips > 0) & (pivots < self._n_entries)[cell_indices]
            )
            cursors[to_advance] = np.searchsorted(
                self._postings, self._postings[cursors[to_advance]] + skips[to_advance]
            )
            is_active = (pivots < self._n_entries)[cell_indices] & (
                cursors < self._segment_bounds[segments + 1]
            )
            cells = cells[is_active]
            segments = segments[is_active]
            cursors = cursors[is_active]


def _min_window_scores(
    weights: np.ndarray,
    posting_ids: np.ndarray,
    lengths: np.ndarray,
    window_sizes: np.ndarray,
) -> np.ndarray:
    """Return each entry's minimum sliding-window score, summing the weights of the distinct terms in each window."""
    order = np.argsort(posting_ids, kind="stable")
    is_duplicate = np.diff(posting_ids[order]) == 0
    prev_occurrence = np.full(len(posting_ids), -1)
    prev_occurrence[order[1:][is_duplicate]] = order[:-1][is_duplicate]

    n_windows = lengths - window_sizes + 1
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
    sizes = np.repeat(window_sizes, n_windows)
    scores = np.zeros(len(starts))
    for offset in range(window_sizes.max()):
        positions = np.minimum(starts + offset, len(posting_ids) - 1)
        scores += weights[posting_ids[positions]] * (
            (offset < sizes) & (prev_occurrence[positions] < starts)
        )
    return np.minimum.reduceat(scores, lengths_to_offsets(n_windows)[:-1])
