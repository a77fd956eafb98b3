"""Iterative message passing between courses and their students, without reshuffling the enrolments.

Students are partitioned into blocks and courses into shards. The enrolments of each (block, shard) pair are packed once
into a single row, called a tile. Each iteration then shuffles only arrays with one value per course in a block.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from rollbook.sources.scratch import materialize, release

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of enrolments per block. Blocks shrink as far as MIN_BLOCK_SIZE if that uses more cores.
BLOCK_SIZE = 2_000_000
MIN_BLOCK_SIZE = 50_000

# Number of vector elements that a block processes at a time.
STRIP_WIDTH = 32

_ENTRY_COLUMNS = ["topic", "place", "width", "value"]
_TILE_SCHEMA = "block int, shard int, courses binary, sizes binary, students binary, weights binary"
_MESSAGE_SCHEMA = "block int, shard int, topic int, first int, known binary, origin binary, vectors binary"
_ROUTING_FIELDS = dict.fromkeys(["block", "shard", "topic", "first"], pa.int32())
_ARROW_MESSAGE_SCHEMA = pa.schema(
    _ROUTING_FIELDS | dict.fromkeys(["known", "origin", "vectors"], pa.binary())
)


class Block(NamedTuple):
    """Enrolments sorted by ``course``, with course offsets in ``starts``. Course and student indices are zero-based."""

    course: np.ndarray
    student: np.ndarray
    weight: np.ndarray
    starts: np.ndarray


# Maps one input value per course in a block to one result per course, aggregated over the block's students.
BlockFunction = Callable[[Block, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PartitionedEnrolments:
    """Packed enrolments (``by_block``) and each block's course ids (``by_shard``), in ``count`` partitions."""

    by_block: DataFrame
    by_shard: DataFrame
    count: int

    def exchange(self, rows: DataFrame, block_fn: BlockFunction) -> DataFrame:
        """Add each row's course ``vector`` and ``answers``, the per-element results of ``block_fn`` summed over blocks.

        A ``course_id`` has one vector per ``topic`` in which it has rows. Each row adds its ``value`` at index
        ``place``, and ``width`` is the length of the topic's vectors. None of these may be null. For each topic,
        ``block_fn`` receives all of a student's enrolments in the courses that have a vector.
        """
        passthrough_fields = [
            field for field in rows.schema if field.name not in _ENTRY_COLUMNS
        ]
        result_fields = [
            StructField(name, ArrayType(rows.schema["value"].dataType))
            for name in ("vector", "answers")
        ]
        schema = StructType(
            [
                StructField(field.name, field.dataType)
                for field in passthrough_fields + result_fields
            ]
        )

        def group_by_id(table: DataFrame, key: str) -> Any:
            return table.repartitionById(self.count, key).groupBy(key)

        def process_block(messages: pa.Table, tiles: pa.Table) -> pa.Table:
            return _build_replies(messages, tiles, block_fn)

        shards = group_by_id(
            rows.withColumn(
                "shard", _get_shard_id(col("course_id"), self.count).cast("int")
            ),
            "shard",
        )
        outgoing = shards.cogroup(self.by_shard.groupBy("shard")).applyInArrow(
            _build_messages, _MESSAGE_SCHEMA
        )
        replies = (
            group_by_id(outgoing, "block")
            .cogroup(self.by_block.groupBy("block"))
            .applyInArrow(process_block, _MESSAGE_SCHEMA)
        )
        return shards.cogroup(group_by_id(replies, "shard")).applyInArrow(
            _aggregate_replies, schema
        )


def build_course_lists(enrolments: DataFrame) -> DataFrame:
    """Materialize each student's courses as a ``taken`` array, given one row per ``student_id`` and ``course_id``.

    The input must have an integer ``weight`` column. Any other columns are preserved in the array.
    """
    detail_cols = [name for name in enrolments.columns if name != "student_id"]
    return materialize(
        enrolments.groupBy("student_id")
        .agg(collect_list(struct(*detail_cols)).alias("taken"))
        .withColumn("course_count", F.size("taken"))
        .withColumn(
            "middle_course",
            expr("get(sort_array(taken.course_id), int(course_count DIV 2))"),
        )
    )


@contextmanager
def packed_rosters(
    lists: DataFrame, places: int = 0
) -> Iterator[PartitionedEnrolments]:
    """Pack and cache ``build_course_lists`` output for the context; ``places`` is the vector length summed over rows."""
    size = max(lists.agg(zeroifnull(F.sum("course_count"))).first()[0], places)
    cores = lists.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(1, ceil(size / BLOCK_SIZE), min(cores, size // MIN_BLOCK_SIZE))
    # Any partitioning gives the same results, but co-locating classmates means fewer courses per block and smaller messages.
    tiles = materialize(
        lists.select("middle_course", "student_id", "taken.course_id", "taken.weight")
        .repartitionByRange(num_partitions, "middle_course", "student_id")
        .select(spark_partition_id().alias("block"), "course_id", "weight")
        .mapInArrow(
            partial(_split_block_by_shard, shard_count=num_partitions), _TILE_SCHEMA
        )
    )
    # Caching preserves partitioning, which Spark knows once the cache is populated. Lost partitions are reread from the tiles.
    by_block = tiles.drop("courses").repartitionById(num_partitions, "block")
    by_shard = tiles.select("block", "shard", "courses").repartitionById(
        num_partitions, "shard"
    )
    try:
        for table in (by_block, by_shard):
            table.persist(StorageLevel.DISK_ONLY).count()
        yield PartitionedEnrolments(by_block, by_shard, num_partitions)
    finally:
        for table in (by_block, by_shard):
            table.unpersist()
        release(tiles)


def _get_shard_id(course_id: Any, count: int) -> Any:
    """Hash course ids to shards, using arithmetic that gives the same result for Spark columns and NumPy arrays."""
    prime = 2**31 - 1
    return (course_id % prime + prime) * 1_327_217_885 % prime % count


def _split_block_by_shard(
    batches: Iterator[pa.RecordBatch], shard_count: int
) -> Iterator[pa.RecordBatch]:
    """Split a block's enrolments into one tile for each shard in which its students have courses."""
    non_empty_batches = [batch for batch in batches if batch.num_rows]
    if not non_empty_batches:
        return
    students = pa.Table.from_batches(non_empty_batches)
    student = pc.list_parent_indices(students["course_id"].combine_chunks()).to_numpy()
    course_id, weight = (
        pc.list_flatten(students[name]).to_numpy() for name in ("course_id", "weight")
    )
    shard = _get_shard_id(course_id.astype(np.int64), shard_count)
    order = np.lexsort((course_id, shard))
    for indices in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        courses, sizes = np.unique(course_id[indices], return_counts=True)
        arrays = {
            "courses": courses,
            "sizes": sizes,
            "students": student[indices],
            "weights": weight[indices],
        }
        tile_key = {"block": students["block"][0].as_py(), "shard": shard[indices[0]]}
        yield pa.RecordBatch.from_pydict(
            {name: pa.array([value], pa.int32()) for name, value in tile_key.items()}
            | {name: [_serialize_array(values)] for name, values in arrays.items()}
        )


def _iter_topics(
    rows: pa.Table,
) -> Iterator[tuple[int, pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each topic, its rows, their sorted course ids, each row's index into the ids, and the column vectors."""
    for topic in pc.unique(rows["topic"]).to_pylist():
        topic_rows = rows.filter(pc.equal(rows["topic"], topic))
        course_ids, course_index = np.unique(
            topic_rows["course_id"].to_numpy(), return_inverse=True
        )
        values = topic_rows["value"].to_numpy()
        vectors = np.zeros(
            (topic_rows["width"][0].as_py(), len(course_ids)), values.dtype
        )
        np.add.at(vectors, (topic_rows["place"].to_numpy(), course_index), values)
        yield topic, topic_rows, course_ids, course_index, vectors


def _build_messages(rows: pa.Table, tiles: pa.Table) -> pa.Table:
    """Build a shard's messages to each block: a ``known`` course mask, the vectors and their shard indices (``origin``)."""
    courses_by_block = {
        tile["block"]: _deserialize_array(tile["courses"]).astype(np.int64)
        for tile in tiles.to_pylist()
    }
    messages = []
    for topic, topic_rows, course_ids, _, vectors in _iter_topics(rows):
        header = {"shard": topic_rows["shard"][0].as_py(), "topic": topic}
        for block, courses in courses_by_block.items():
            course_index = np.searchsorted(course_ids, courses)
            has_vector = course_ids.take(course_index, mode="clip") == courses
            source_indices = course_index[has_vector]
            if len(source_indices):
                routing = {
                    "block": block,
                    "known": _serialize_array(has_vector),
                    "origin": _serialize_array(np.diff(source_indices, prepend=0)),
                }
                for start in range(0, len(vectors), STRIP_WIDTH):
                    chunk = vectors[start : start + STRIP_WIDTH].take(
                        source_indices, axis=1
                    )
                    messages.append(
                        header
                        | routing
                        | {"first": start, "vectors": _serialize_array(chunk)}
                    )
    return pa.Table.from_pylist(messages, _ARROW_MESSAGE_SCHEMA)


def _build_replies(
    messages: pa.Table, tiles: pa.Table, block_fn: BlockFunction
) -> pa.Table:
    """Return one block's messages with their vectors replaced by the results of ``block_fn``."""
    arrays_by_shard = {
        tile["shard"]: [
            _deserialize_array(tile[name]) for name in ("sizes", "students", "weights")
        ]
        for tile in tiles.to_pylist()
    }

    def select_enrolments(message: dict) -> tuple[np.ndarray, ...]:
        (sizes, students, weights), has_vector = arrays_by_shard[
            message["shard"]
        ], _deserialize_array(message["known"])
        indices = np.flatnonzero(np.repeat(has_vector, sizes))
        return sizes[has_vector], students[indices], weights[indices]

    replies = []
    for group in _group_messages(messages.sort_by("shard"), "topic", "first").values():
        sizes, student, weight = (
            np.concatenate(arrays, dtype=np.int64)
            for arrays in zip(*map(select_enrolments, group))
        )
        block = Block(
            np.repeat(np.arange(len(sizes)), sizes),
            student,
            weight,
            np.cumsum(sizes) - sizes,
        )
        vectors = [_deserialize_array(message["vectors"]) for message in group]
        results = np.stack([block_fn(block, values) for values in np.hstack(vectors)])
        end_offsets = np.cumsum([chunk.shape[1] for chunk in vectors])
        for message, chunk in zip(group, np.hsplit(results, end_offsets[:-1])):
            replies.append(
                message | {"known": None, "vectors": _serialize_array(chunk)}
            )
    return pa.Table.from_pylist(replies, _ARROW_MESSAGE_SCHEMA)


def _aggregate_replies(rows: pa.Table, replies: pa.Table) -> pa.Table:
    """Sum the replies to one shard in block order, so floating-point rounding is deterministic across task retries."""
    replies_by_topic = _group_messages(replies.sort_by("block"), "topic")
    output_tables = []
    for topic, topic_rows, _, course_index, vectors in _iter_topics(rows):
        totals = np.zeros(vectors.T.shape, vectors.dtype)
        for reply in replies_by_topic[(topic,)]:
            source_indices = np.cumsum(
                _deserialize_array(reply["origin"]), dtype=np.int64
            )
            totals[
                source_indices, reply["first"] : reply["first"] + STRIP_WIDTH
            ] += _deserialize_array(reply["vectors"]).T
        offsets = pa.array(
            np.arange(topic_rows.num_rows + 1) * len(vectors), pa.int32()
        )
        topic_rows = topic_rows.drop_columns([*_ENTRY_COLUMNS, "shard"])
        for name, values in (("vector", vectors.T), ("answers", totals)):
            topic_rows = topic_rows.append_column(
                name, pa.ListArray.from_arrays(offsets, values[course_index].ravel())
            )
        output_tables.append(topic_rows)
    return pa.concat_tables(output_tables)


def _group_messages(messages: pa.Table, *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for message in messages.to_pylist():
        groups[tuple(message[key] for key in keys)].append(message)
    return groups


def _serialize_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress a vector or matrix. Non-negative integers are downcast to the smallest type that fits."""
    if values.dtype.kind == "i" and values.min() >= 0:
        values = values.astype(np.min_scalar_type(-int(values.max()) - 1))
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    header = np.array(
        [ord(values.dtype.char), values.nbytes, len(values) if values.ndim == 2 else 0],
        np.int64,
    )
    return header.tobytes() + pa.compress(byte_planes.copy().data, "zstd", asbytes=True)


def _deserialize_array(data: bytes) -> np.ndarray:
    header = np.frombuffer(data, np.int64, 3)
    type_code, num_bytes, num_rows = header.tolist()
    dtype = np.dtype(chr(type_code))
    byte_planes = np.frombuffer(
        pa.decompress(data[header.nbytes :], num_bytes, "zstd"), np.uint8
    ).reshape(dtype.itemsize, -1)
    values = np.stack(list(byte_planes), axis=1).view(dtype).ravel()
    return values.reshape(num_rows, -1) if num_rows else values
