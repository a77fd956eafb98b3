"""Estimate corpus word frequencies with a fixed-size array of hashed counters that fits in each task's memory."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.arrays import compress_array, decompress_array
from rollbook.llm.tasks import CACHED_BYTES, ship_package, text_blocks
from rollbook.llm.words import split_words

# 32 MB of counters, split into slices that are aggregated in parallel.
_COUNTER_BITS = 23
_NUM_SLICES = 256
_SLICE_SIZE = (1 << _COUNTER_BITS) // _NUM_SLICES


@dataclass(frozen=True)
class WordCounts:
    """Approximate word counts. Hash collisions can cause overestimates but never underestimates."""

    counters: np.ndarray

    @property
    def total(self) -> int:
        return int(self.counters.sum(dtype=np.float64))

    def estimates(self, hashes: np.ndarray) -> np.ndarray:
        return self.counters[_counter_indices(hashes)]


def count_words(df: DataFrame) -> WordCounts:
    """Count the words in the ``text`` column."""
    ship_package(df.sparkSession)
    partial_counts = df.select("text").mapInArrow(
        _count_partition, "slice bigint, places binary, counts binary"
    )
    totals = partial_counts.groupBy("slice").applyInArrow(
        _merge_counts, "slice bigint, counts binary"
    )
    counters = np.zeros((_NUM_SLICES, _SLICE_SIZE), np.float32)
    for slice_id, counts in totals.collect():
        counters[slice_id] = decompress_array(counts, np.float32)
    return WordCounts(counters.ravel())


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).view(np.int64)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(1 << _COUNTER_BITS, np.uint32)
    for block in text_blocks(batches, CACHED_BYTES):
        np.add.at(
            counters,
            _counter_indices(split_words(pc.ascii_lower(block["text"])).hashes()),
            np.uint32(1),
        )
    for slice_id, counts in enumerate(counters.reshape(_NUM_SLICES, -1)):
        indices = np.flatnonzero(counts > 0)
        compressed = {
            "places": [compress_array(indices, np.int32)],
            "counts": [compress_array(counts[indices], np.uint32)],
        }
        yield pa.record_batch({"slice": [slice_id], **compressed})


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(_SLICE_SIZE, np.int64)
    for batch in batches:
        for indices, counts in zip(batch["places"], batch["counts"]):
            totals[decompress_array(indices.as_py(), np.int32)] += decompress_array(
                counts.as_py(), np.uint32
            )
    yield pa.record_batch(
        {"slice": batch["slice"][:1], "counts": [compress_array(totals, np.float32)]}
    )
