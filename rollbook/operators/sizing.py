"""Shuffle partition sizing based on input size, so that memory per task stays constant as tables grow."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame

from rollbook.operators.joins import SMALL_BYTES, estimated_bytes
from rollbook.session import get_shuffle_partitions, temporary_defaults

# Target on-disk bytes per task. Rows of ids take about ten times as much memory in a hash table or a sort.
TASK_BYTES = 8 << 20

# Spark estimates a source of unknown size at 2^63 bytes and a join at the product of its sides. Neither is a real size.
_MAX_TRUSTED_SIZE_ESTIMATE = 1 << 38


def estimate_partition_count(*tables: DataFrame, growth: float = 1) -> int:
    """Estimate the partition count for stored ``tables`` after a row fan-out of ``growth``; at least the session default."""
    total_bytes = sum(
        size
        for size in map(estimated_bytes, tables)
        if size <= _MAX_TRUSTED_SIZE_ESTIMATE
    )
    return max(
        get_shuffle_partitions(tables[0].sparkSession),
        ceil(total_bytes * growth / TASK_BYTES),
    )


def with_shuffle_hash_hint(
    table: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Hint ``table`` as the build side of a shuffle hash join over ``num_partitions``, to avoid sorting the other side.

    No hint is added if the table is small enough to broadcast or if its partitions might not fit in memory.
    """
    max_bytes = (
        2 * TASK_BYTES * (num_partitions or get_shuffle_partitions(table.sparkSession))
    )
    return (
        table.hint("shuffle_hash")
        if SMALL_BYTES < estimated_bytes(table) <= max_bytes
        else table
    )


@contextmanager
def sized_shuffles(*tables: DataFrame) -> Iterator[None]:
    """Size shuffle partitions for ``tables`` within the context. Spark can still coalesce and split partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            estimate_partition_count(*tables)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TASK_BYTES),
    }
    with temporary_defaults(tables[0].sparkSession, settings):
        yield
