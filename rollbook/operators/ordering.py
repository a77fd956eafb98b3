"""Ordered row numbering and running aggregates that avoid moving all rows to a single partition."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    when,
)

from rollbook.session import get_shuffle_partitions
from rollbook.sources.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33

_SAMPLES_PER_RANGE = 100


def next_id(table: DataFrame) -> int:
    """Return the table's maximum ``id`` plus one, or 1 if it is empty."""
    max_id = table.agg(F.max("id")).first()[0]
    return 1 if max_id is None else max_id + 1


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    start: int = 1,
    step: int = 1,
    name: str = "id",
    only: Column | None = None,
    subsets: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Assign gapless ids ordered by ``order_by``, which must have no ties. Rows not matching ``only`` get null.

    The rows are range-partitioned, sorted and materialized once, because Spark resamples the range
    boundaries on every sort. A row's number is then its position within its partition plus the sizes
    of all preceding partitions. There is one range per shuffle partition.

    ``subsets`` adds more id columns from the same sort, each covering the numbered rows that match its condition.
    """
    if step == 0:
        raise ValueError("Ids need a step other than 0.")
    # Inside F.when, the counter increments only for rows that match the condition.
    subset_positions = {
        subset: when(condition, monotonically_increasing_id())
        for subset, condition in (subsets or {}).items()
    }
    sorted_rows = materialize(
        rows.withColumn(
            "_skipped", lit(False) if only is None else ~only.eqNullSafe(True)
        )
        .repartitionByRange(*order_by)
        .sortWithinPartitions("_skipped", *order_by)
        .withColumns({"_place": monotonically_increasing_id(), **subset_positions})
    )
    needs_id = ~col("_skipped")
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position_cols = {name: "_place"} | {subset: subset for subset in subset_positions}
    count_exprs = [
        count(position_col).alias(position_col)
        for position_col in position_cols.values()
    ]
    partition_counts = (
        sorted_rows.filter(needs_id)
        .groupBy(partition_id.alias("_block"))
        .agg(*count_exprs)
        .collect()
    )

    def build_id(position_col: str) -> Column:
        sizes = {row["_block"]: row[position_col] for row in partition_counts}
        offsets = accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
        position = get(_bigint_array(list(offsets)), partition_id) + col(
            position_col
        ) % (1 << _POSITION_BITS)
        return when(needs_id, position * step + start)

    return sorted_rows.withColumns(
        {
            id_col: build_id(position_col)
            for id_col, position_col in position_cols.items()
        }
    ).drop("_skipped", "_place")


def with_sparse_ids(rows: DataFrame, start: int) -> DataFrame:
    """Add a unique ``id`` >= ``start`` without a shuffle. The result is non-deterministic, so write it only once.

    Ids are interleaved across partitions, so gaps arise only from differences in partition size.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    return rows.coalesce(num_partitions).withColumn(
        "id", position * num_partitions + spark_partition_id() + start
    )


def nearest(value: Column) -> Column:
    """Return the closest non-null value when used in a ``RunningAggregate``."""
    return last(value, ignorenulls=True)


@dataclass(frozen=True)
class RunningAggregate:
    """``F.min``, ``F.max``, ``F.sum`` or ``nearest`` of a value over preceding rows, or following rows if ``after``."""

    aggregate: Callable[[Column], Column]
    value: Column
    after: bool = False

    def over(self, partition_cols: Sequence[str], order: str, value: Column) -> Column:
        # Spark evaluates a growing window frame incrementally, but recomputes a shrinking frame for every row.
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order) if self.after else asc(order)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, order: str) -> Column:
        """Return the partial aggregate of a whole bucket, which carries over to subsequent buckets."""
        if self.aggregate is nearest:
            return (min_by if self.after else max_by)(
                self.value, when(self.value.isNotNull(), col(order))
            )
        return self.aggregate(self.value)

    def merge(self, in_bucket: Column, carry: Column) -> Column:
        if self.aggregate is F.sum:
            return coalesce(in_bucket + carry, in_bucket, carry)
        return {F.min: least, F.max: greatest, nearest: coalesce}[self.aggregate](
            in_bucket, carry
        )


class OrderedGroups:
    """Rows grouped by the non-null columns ``by``, with each group ordered by an integer column without ties.

    A plain window sorts a whole group in one task, so it is used only if no group of ``rows`` exceeds the average
    partition size. Otherwise each group is split into range buckets: one window runs within each bucket, and a
    second window over per-bucket partial aggregates adds the contribution of the other buckets.
    """

    def __init__(self, rows: DataFrame, by: Sequence[str], order: str):
        self._by, self._order = list(by), order
        self._span = (
            quantile_buckets(rows, order)
            if not by or _has_skewed_group(rows, by)
            else None
        )

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates to the original rows or rows derived from them; null where no row contributes."""
        by, order = self._by, self._order
        if self._span is None:
            return rows.withColumns(
                {
                    name: agg.over(by, order, agg.value)
                    for name, agg in aggregates.items()
                }
            )

        rows = rows.withColumn("_span", self._span)
        bucket_keys = [*by, "_span"]
        carry_cols = {name: f"_far_{name}" for name in aggregates}
        carry_by_bucket = (
            rows.groupBy(bucket_keys)
            .agg(*(agg.summary(order).alias(name) for name, agg in aggregates.items()))
            .select(
                *bucket_keys,
                *(
                    agg.over(by, "_span", col(name)).alias(carry_cols[name])
                    for name, agg in aggregates.items()
                ),
            )
        )
        return (
            rows.withColumns(
                {
                    name: agg.over(bucket_keys, order, agg.value)
                    for name, agg in aggregates.items()
                }
            )
            .join(carry_by_bucket, bucket_keys, "left")
            .withColumns(
                {
                    name: agg.merge(col(name), col(carry_cols[name]))
                    for name, agg in aggregates.items()
                }
            )
            .drop("_span", *carry_cols.values())
        )


def quantile_buckets(rows: DataFrame, order: str) -> Column:
    """Build an expression that splits ``rows`` into roughly equal range buckets on the integer column ``order``.

    The boundaries come from a fixed number of samples per bucket. They affect only how balanced the buckets are.
    """
    num_buckets = get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_buckets / max(rows.count(), 1))
    quantiles = expr(
        f"array({', '.join(f'{index / num_buckets}D' for index in range(num_buckets))})"
    )
    sample = rows.select(order).sample(fraction, seed=0)
    bounds = sorted(
        set(
            (
                sample.agg(
                    percentile_approx(order, quantiles, 10 * num_buckets)
                ).first()[0]
                or []
            )[1:]
        )
    )
    bounds_array = _bigint_array(bounds)

    def advance(bucket: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, bucket + stride - 1) <= col(order), bucket + stride
        ).otherwise(bucket)

    # Binary search for the number of boundaries less than or equal to the value.
    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]
    return F.aggregate(lit(strides), lit(0), advance)


def _has_skewed_group(rows: DataFrame, by: Sequence[str]) -> bool:
    max_group_size, total_rows = (
        rows.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    )
    return (
        total_rows is not None
        and max_group_size * get_shuffle_partitions(rows.sparkSession) > total_rows
    )


def _bigint_array(values: Sequence[int]) -> Column:
    return expr(
        f"CAST(array({', '.join(f'{value}L' for value in values)}) AS ARRAY<BIGINT>)"
    )
