"""An R-tree over count vectors for exact set-similarity search (Zhang et al., 2017).

Elements are hashed into a few buckets, and each set is represented by its vector of bucket counts. The overlap of two
sets is at most the sum of the element-wise minima of their vectors. The upper corner of a bounding box gives an upper
bound on that sum for every vector in the box.
"""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import segment_ids, concat_ranges, run_offsets
from rollbook.llm.shingles import JaccardThreshold

GROUPS = 64

_FANOUT = 16
_QUERIES_PER_BATCH = 32


def count_vectors(keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the count vector of each set from the concatenated element hashes."""
    flat_indices = segment_ids(lengths) * GROUPS + keys % GROUPS
    return (
        np.bincount(flat_indices, minlength=len(lengths) * GROUPS)
        .reshape(-1, GROUPS)
        .astype(np.int32)
    )


class CountTree:
    """A packed R-tree of at least one count vector. ``sizes`` may include elements omitted from the vectors."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray):
        self._order = _packing_order(
            np.column_stack([sizes, vectors]), np.arange(len(vectors))
        )
        self._levels = [(vectors[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > 1:
            upper_corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), _FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(upper_corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def candidates(
        self, vectors: np.ndarray, sizes: np.ndarray, limit: JaccardThreshold
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (query index, candidate set indices) for each query with candidates that pass the overlap bound."""
        for batch_start in range(0, len(vectors), _QUERIES_PER_BATCH):
            queries = np.arange(
                batch_start, min(batch_start + _QUERIES_PER_BATCH, len(vectors))
            )
            nodes = np.zeros_like(queries)
            for upper_corners, min_sizes in self._levels:
                n_children = np.minimum(_FANOUT, len(min_sizes) - nodes * _FANOUT)
                queries = np.repeat(queries, n_children)
                nodes = concat_ranges(nodes * _FANOUT, n_children)
                max_overlap = np.minimum(vectors[queries], upper_corners[nodes]).sum(
                    axis=1
                )
                is_candidate = limit.reached(
                    max_overlap, sizes[queries], min_sizes[nodes]
                )
                queries = queries[is_candidate]
                nodes = nodes[is_candidate]
            offsets = run_offsets(queries)
            for start, stop in zip(offsets, offsets[1:]):
                yield queries[start], self._order[nodes[start:stop]]


def _packing_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order vectors by recursively splitting the widest dimension at node boundaries, keeping bounding boxes small."""
    if len(indices) <= _FANOUT:
        return indices
    indices = indices[
        np.argsort(
            vectors[indices, np.ptp(vectors[indices], axis=0).argmax()], kind="stable"
        )
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _packing_order(vectors, indices[:split]),
            _packing_order(vectors, indices[split:]),
        ]
    )
