"""Pack documents into full training sequences with balanced compute cost.

Attention does not cross document boundaries, so a piece of ``n`` tokens costs ``n + attention * n * n``. A sequence
with one long piece costs more than one with many short pieces, and the most expensive sequence determines the duration
of a training step.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.tasks import BLOCK_BYTES, ROW_BYTES, ship_package
from rollbook.llm.tokenizing import TextEncoder
from rollbook.sources.scratch import materialize

# In a layer of width d, causal attention takes 2 n^2 d operations and the rest takes 24 n d^2. Assumes d = 1024.
ATTENTION_COST = 1 / (12 * 1024)

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "cost double, ids binary"
)
_ID_BYTES = 4


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 4096,
    attention: float = ATTENTION_COST,
    pool_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign each token to one sequence of at most ``capacity`` tokens.

    Documents are hash-partitioned by id into pools of about ``pool_bytes`` of text. Each pool is packed independently,
    with less than one sequence of padding. Pools are random samples of the corpus, so sequence costs are similar across
    pools, and the result does not depend on input partitioning. A null or empty text yields only ``end_id``. Rows with
    a null or duplicate id are packed as separate documents.

    Returns one row per piece: ``doc_id``, ``start`` within the document's ``doc_tokens``, ``length``, ``sequence_id``
    (not consecutive), ``offset`` within the sequence, ``cost``, and ``ids`` as little-endian uint32 values.
    """
    if capacity < 1 or attention < 0:
        raise ValueError(
            "Packing needs a capacity of at least 1 and an attention cost of at least 0."
        )
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    pooled, n_pools = _assign_pools(
        docs.select(col("doc_id").cast("bigint"), "text"), pool_bytes
    )

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids, lengths = broadcast_encoder.value.encode(rows["text"].combine_chunks())
        ids, lengths = (
            np.insert(ids, np.cumsum(lengths), end_id).astype("<u4", copy=False),
            lengths + 1,
        )
        document, start, length, sequence, offset = np.array(
            pack_balanced(lengths.tolist(), capacity, attention)
        ).T
        piece_starts = lengths_to_offsets(lengths)[document] + start
        return pa.table(
            {
                "doc_id": rows["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": lengths[document],
                "sequence_id": sequence * n_pools + rows["pool"][0].as_py(),
                "offset": offset,
                "cost": length + float(attention) * length * length,
                "ids": [
                    ids[pos : pos + count].tobytes()
                    for pos, count in zip(piece_starts, length)
                ],
            }
        )

    return pooled.groupBy("pool").applyInArrow(pack_pool, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` unless the token count is a power of two.

    ``doc_ids`` and ``lengths`` list the pieces in order so that a trainer can build the attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_size = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sorted_pieces.alias("pieces"),
            F.sum("length").alias("n_tokens"),
            F.sum("cost").alias("cost"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            "cost",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(
                ids, padded_size * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
            ).alias("ids"),
        )
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention: float
) -> list[Piece]:
    """Pack documents into the fewest sequences, assigning them longest first to the lowest-cost sequence with space.

    A document longer than ``capacity`` fills whole sequences first. A piece that fits in no sequence is split to fill
    the largest gap, and its remainder is requeued. Ties are broken by lowest document index and lowest sequence index.
    """
    n_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    pending = [
        (-min(capacity, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    heapq.heapify(pending)
    cost_heap = [(0.0, sequence) for sequence in range(n_sequences)]
    space_heap: list[tuple[int, int]] = []
    pieces = []
    while pending:
        negative_length, document, start = heapq.heappop(pending)
        required_space = -negative_length
        # Piece lengths never increase, so a sequence that fits this piece stays eligible until it is selected.
        while space_heap and -space_heap[0][0] >= required_space:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)
        length = min(required_space, free_space[sequence])
        if length < required_space:
            heapq.heappush(pending, (length - required_space, document, start + length))
        pieces.append(
            Piece(document, start, length, sequence, capacity - free_space[sequence])
        )
        free_space[sequence] -= length
        costs[sequence] += length + attention * length * length
        heapq.heappush(space_heap, (-free_space[sequence], sequence))
    return pieces


def _assign_pools(docs: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``pool`` column and return the DataFrame along with the number of pools.

    If duplicates of a single id would overflow a pool, all rows are hashed by a generated row id instead of ``doc_id``.
    That assignment is materialized so that retried tasks send their rows to the same pools.
    """
    size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    by_id = docs.groupBy("doc_id").agg(
        F.sum(size).alias("size"), F.max(size).alias("largest")
    )
    total_bytes, skew_bytes = (
        value or 0
        for value in by_id.agg(F.sum("size"), expr("max(size - largest)")).first()
    )
    n_pools = total_bytes // pool_bytes + 1
    if skew_bytes <= pool_bytes:
        return docs.withColumn("pool", pmod(xxhash64("doc_id"), lit(n_pools))), n_pools
    pool = pmod(xxhash64(monotonically_increasing_id()), lit(n_pools))
    return materialize(docs.withColumn("pool", pool)), n_pools
