"""Represent texts as sets of word shingles, each sorted by ascending document frequency."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from rollbook.llm.arrays import (
    extend_hashes,
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    sorted_distinct,
    segment_sums,
)
from rollbook.llm.blocks import Block, WordBlocks
from rollbook.sources.scratch import materialize, release

Numbers = TypeVar("Numbers", np.ndarray, Column)


class JaccardThreshold:
    """A minimum Jaccard similarity, stored as a fraction so rounding never drops a pair exactly at the threshold."""

    def __init__(self, similarity: float):
        if not 0.001 <= similarity <= 1:
            raise ValueError("The similarity must lie between 0.001 and 1.")
        self.shared, self.of = (
            Fraction(similarity).limit_denominator(1_000_000).as_integer_ratio()
        )

    def reached(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        return overlap * (self.shared + self.of) >= (size + other_size) * self.shared

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix filter lengths: similar sets with the same ordering share an element in their prefixes."""
        return np.minimum(sizes, sizes * (self.of - self.shared) // self.of + 1)

    def largest_partner(self, overlap: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the other set for which ``overlap`` still meets the threshold."""
        return overlap * (self.shared + self.of) // self.shared - sizes


@dataclass(frozen=True)
class RankedSets:
    """Row ``i`` has the set ``keys[bounds[i]:bounds[i + 1]]``. A key's frequency is an upper bound on its row count."""

    keys: np.ndarray
    frequencies: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def n_private(self) -> np.ndarray:
        """The number of elements unique to each row. They sort first and cannot contribute to any overlap."""
        return segment_sums(self.frequencies == 1, self.bounds)

    @cached_property
    def repeated(self) -> np.ndarray:
        """Whether each set duplicates an earlier one in this batch."""
        return pd.DataFrame(self.fingerprints).duplicated().to_numpy()

    @cached_property
    def fingerprints(self) -> np.ndarray:
        """Two 64-bit hashes per set. Equal sets have equal fingerprints."""
        return np.stack(
            [
                segment_sums(self.keys, self.bounds),
                segment_sums(mix64(self.keys), self.bounds),
            ],
            axis=1,
        )

    def after_private(self, values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the ``values`` of each set's first ``lengths`` elements, after skipping those unique to its row."""
        return to_list_array(
            values[concat_ranges(self.bounds[:-1] + self.n_private, lengths)], lengths
        )


def rank_sets(
    keys: np.ndarray,
    frequencies: np.ndarray,
    key_indices: np.ndarray,
    lengths: np.ndarray,
) -> RankedSets:
    """Build each row's set, rarest key first, from flat indices into the sorted ``keys`` and per-row ``lengths``."""
    frequency_order = np.argsort(frequencies, kind="stable")
    key_ranks = np.empty_like(frequency_order)
    key_ranks[frequency_order] = np.arange(len(keys))
    row_ids, ranks = _distinct_memberships(key_ranks[key_indices], lengths)
    members = frequency_order[ranks]
    return RankedSets(
        keys[members],
        frequencies[members],
        np.searchsorted(row_ids, np.arange(len(lengths) + 1)),
    )


def summarize_shingle_sets(
    df: DataFrame,
    words: int,
    summarize: Callable[[RankedSets], dict[str, np.ndarray | pa.Array]],
    schema: str,
) -> DataFrame:
    """Materialize ``df``, replacing ``text`` with the ``schema`` columns that ``summarize`` derives from its shingles.

    A text with fewer than ``words`` words forms a single shingle. Shingles are identified by 64-bit hashes.
    """
    if words < 1:
        raise ValueError("A shingle needs at least one word.")
    blocks = WordBlocks(df)
    counts = blocks.count(partial(_count_document_frequencies, words=words))

    def summarize_block(
        block: Block, frequencies: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        keys, key_indices, lengths = _extract_shingles(block, words)
        return summarize(rank_sets(keys, frequencies, key_indices, lengths))

    summary_df = materialize(blocks.apply(summarize_block, [counts], schema))
    release(blocks.table, counts)
    return summary_df


def _extract_shingles(
    block: Block, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingle hashes, each occurrence's index into them, and the count per row."""
    lengths = np.diff(block.bounds)
    counts = np.maximum(lengths - words + 1, np.minimum(lengths, 1))
    starts = concat_ranges(block.bounds[:-1], counts)
    row_lengths = np.repeat(lengths, counts)
    hashes = block.vocabulary[block.words]
    keys = np.zeros(len(starts), np.uint64)
    for offset in range(words):
        keys = np.where(
            offset < row_lengths,
            extend_hashes(keys, hashes.take(starts + offset, mode="clip")),
            keys,
        )
    return *np.unique(keys, return_inverse=True), counts


def _distinct_memberships(
    indices: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated (row, index) pairs as two arrays."""
    pairs = sorted_distinct(segment_ids(lengths) << 32 | indices)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    block: Block, words: int
) -> tuple[np.ndarray, np.ndarray]:
    keys, key_indices, lengths = _extract_shingles(block, words)
    return keys, np.bincount(
        _distinct_memberships(key_indices, lengths)[1], minlength=len(keys)
    )
