"""Exact corpus-wide counts, joined back to the documents that use them.

Shuffling one row per n-gram would move several times the size of the text. Instead, the corpus is materialized once as
blocks of dictionary-encoded words. Each block pre-aggregates its keys and sends them, sorted and compressed, to the
shards that own them; each shard returns the global totals in the same order. A key is therefore shuffled once per
block regardless of its frequency. Nothing is collected to the driver, and no task holds more than one block or shard.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, StructType

from rollbook.llm.arrays import lengths_to_offsets, compress_array, decompress_array
from rollbook.llm.tasks import (
    compact_for_write,
    ship_package,
    repartition_if_small,
    text_blocks,
)
from rollbook.llm.words import split_words
from rollbook.operators.changes import union_all
from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize

_WORDS_PER_SHARD = 1_000_000

# Rows are megabytes in size and already compressed; Parquet's defaults would buffer 100 of them at a time.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class Block:
    """A batch of ``rows`` without the text column. The words of row ``i`` are ``words[bounds[i]:bounds[i + 1]]``.

    Each word is an index into ``vocabulary``, the sorted hashes of the block's distinct words.
    """

    rows: pa.Table
    vocabulary: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


# Returns a block's distinct keys (uniformly distributed 64-bit hashes) in ascending order, and their partial counts.
BlockCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class WordBlocks:
    """A tokenized ``text`` column, materialized to shared storage as ``table``. Other columns are passed through."""

    def __init__(self, rows: DataFrame):
        ship_package(rows.sparkSession)
        self._carried = rows.drop("text").schema
        schema = StructType.fromDDL(
            "block bigint, n_words bigint, vocabulary binary, words binary, lengths binary"
        )
        self.table = materialize(
            repartition_if_small(rows).mapInArrow(
                _encode_blocks, schema.add("rows", ArrayType(self._carried))
            ),
            _LARGE_ROW_WRITE_OPTIONS,
        )
        n_words = self.table.agg(F.sum("n_words")).first()[0] or 0
        self._shards = max(
            get_shuffle_partitions(rows.sparkSession), n_words // _WORDS_PER_SHARD
        )

    def count(self, counter: BlockCounter) -> DataFrame:
        """Materialize the global totals of each block's keys, for use with ``apply``.

        Summing ``added`` gives the total count over all keys; summing ``counted`` gives the number of keys with a
        nonzero count.
        """
        shard_min_keys = np.arange(self._shards, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // self._shards
        )

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    keys, counts = counter(_decode_block(batch, row_index))
                    offsets = np.append(
                        np.searchsorted(keys, shard_min_keys), len(keys)
                    )
                    shards = np.flatnonzero(np.diff(offsets))
                    parts = [
                        slice(offsets[shard], offsets[shard + 1]) for shard in shards
                    ]
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(batch["block"][row_index], len(shards)),
                            "shard": shards,
                            "keys": pa.array(
                                [
                                    compress_array(keys[part], np.uint64)
                                    for part in parts
                                ],
                                pa.binary(),
                            ),
                            "counts": pa.array(
                                [
                                    compress_array(counts[part], np.uint32)
                                    for part in parts
                                ],
                                pa.binary(),
                            ),
                        }
                    )

        totals_df = (
            self.table.mapInArrow(
                emit_partial_counts,
                "block bigint, shard bigint, keys binary, counts binary",
            )
            .groupBy("shard")
            .applyInArrow(
                _aggregate_shard_counts,
                "block bigint, shard bigint, totals binary, added bigint, counted bigint",
            )
        )
        return materialize(compact_for_write(totals_df), _LARGE_ROW_WRITE_OPTIONS)

    def apply(
        self,
        compute: Callable[..., dict[str, np.ndarray | pa.Array]],
        counts: Sequence[DataFrame],
        result_schema: str,
    ) -> DataFrame:
        """Return each row's passthrough columns plus the ``result_schema`` columns from ``compute(block, *totals)``.

        ``compute`` receives one array of totals per DataFrame in ``counts``, aligned with the keys the block counted.
        """
        n_counters = len(counts)
        totals_df = union_all(
            [df.withColumn("tally", lit(index)) for index, df in enumerate(counts)]
        )

        def process_block(encoded: pa.Table, block_totals: pa.Table) -> pa.Table:
            parts = [[np.zeros(0, np.int64)] for _ in range(n_counters)]
            for row in block_totals.sort_by("shard").to_pylist():
                parts[row["tally"]].append(decompress_array(row["totals"], np.int64))
            block = _decode_block(encoded, 0)
            passthrough = dict(zip(block.rows.column_names, block.rows.columns))
            return pa.table(
                {**passthrough, **compute(block, *map(np.concatenate, parts))}
            )

        schema = StructType(
            [*self._carried, *StructType.fromDDL(result_schema)]
        ).toNullable()
        return (
            self.table.groupBy("block")
            .cogroup(totals_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, rows in enumerate(text_blocks(batches), first_block_id):
        words = split_words(pc.ascii_lower(rows["text"]))
        vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_words": [len(word_ids)],
                "vocabulary": [compress_array(vocabulary, np.uint64)],
                "words": [compress_array(word_ids, np.int32)],
                "lengths": [compress_array(np.diff(words.bounds), np.int32)],
                "rows": pa.ListArray.from_arrays(
                    [0, len(rows)], rows.drop_columns("text").to_struct_array()
                ),
            }
        )


def _decode_block(encoded: pa.RecordBatch | pa.Table, row_index: int) -> Block:
    return Block(
        pa.Table.from_struct_array(encoded["rows"][row_index].values),
        decompress_array(encoded["vocabulary"][row_index].as_py(), np.uint64),
        decompress_array(encoded["words"][row_index].as_py(), np.int32).astype(
            np.int64
        ),
        lengths_to_offsets(
            decompress_array(encoded["lengths"][row_index].as_py(), np.int32)
        ),
    )


def _aggregate_shard_counts(messages: pa.Table) -> pa.Table:
    keys = [decompress_array(blob.as_py(), np.uint64) for blob in messages["keys"]]
    counts = np.concatenate(
        [decompress_array(blob.as_py(), np.uint32) for blob in messages["counts"]]
    )
    key_ids = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(key_ids, counts).astype(np.int64)
    totals_by_block = np.split(
        totals[key_ids],
        np.cumsum([len(block_keys) for block_keys in keys[:-1]], dtype=np.int64),
    )
    is_first_row = np.arange(len(totals_by_block)) == 0
    return pa.table(
        {
            "block": messages["block"],
            "shard": messages["shard"],
            "totals": [
                compress_array(block_totals, np.int64)
                for block_totals in totals_by_block
            ],
            "added": is_first_row * totals.sum(),
            "counted": is_first_row * np.count_nonzero(totals),
        }
    )
