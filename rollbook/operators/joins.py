"""Many-to-one joins that tolerate skewed join keys.

None of them uses a broadcast hint: every table grows with the university, so Spark chooses the
join strategy from the table sizes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from rollbook.sources.scratch import materialize

# Spark's default broadcast join threshold.
SMALL_BYTES = 10 << 20

MAX_PUSHDOWN_KEYS = 2000

# Minimum value of each common key type. greatest(key, minimum) is non-nullable, so the join pushes down no null
# filter of its own, and a shuffle shared by both sides is still computed only once.
_MIN_LITERAL_BY_TYPE = {"bigint": f"{-(2**63)}L", "int": f"{-(2**31)}", "string": "''"}


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    found: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key; ``found`` names an optional match flag column.

    Adaptive query execution splits a skewed partition across tasks, but only if both sides of the join
    read directly from a shuffle and no downstream step relies on the output partitioning. Grouping by the
    same key just before or after the join would therefore send a hot key to a single task. Wrapping the keys
    in identity expressions hides their partitioning from Spark, so skew join optimization still applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lower_bounds = {
        name: _MIN_LITERAL_BY_TYPE.get(dtype, f"`{name}`")
        for name, dtype in table.dtypes
        if name in keys
    }
    table = table.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    ).selectExpr(
        *_identity_projection(table.columns, lower_bounds),
        *([f"true AS `{found}`"] if found else []),
    )
    joined = rows.join(table, keys, how)
    return joined.selectExpr(
        *_identity_projection(
            [name for name in joined.columns if name != found],
            {key: f"`{key}`" for key in keys},
        ),
        *([f"`{found}` IS NOT NULL AS `{found}`"] if found else []),
    )


def filter_by_keys(
    table: DataFrame, keys: DataFrame, found: str | None = None
) -> DataFrame:
    """Semi-join ``table`` to ``keys`` on all columns of ``keys``.

    Apply this first when only a few rows of a large table are needed: if the keys are small enough to
    broadcast, the table is scanned without a shuffle. With ``found``, all rows are kept and a flag column
    of that name marks the matches, so a single scan can be filtered by several sets of keys.
    """
    how = "left" if found else "left_semi"
    return lookup_join(
        table,
        materialize_for_join(keys.dropna().distinct(), table),
        keys.columns,
        how,
        found,
    )


def fetch_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter like ``filter_by_keys`` on a single column, optimized for streaming micro-batches.

    Up to ``MAX_PUSHDOWN_KEYS`` keys are pushed down into the scan of a large table, which then skips every file and
    row group whose min/max range contains none of them.
    """
    (name,) = keys.columns
    if estimated_bytes(table) > SMALL_BYTES:
        values = [
            value
            for (value,) in keys.dropna()
            .distinct()
            .limit(MAX_PUSHDOWN_KEYS + 1)
            .collect()
        ]
        if len(values) <= MAX_PUSHDOWN_KEYS:
            return materialize(table.filter(col(name).isin(values)))
    return filter_by_keys(table, keys)


def materialize_for_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return ``rows``, materialized first if joining them to ``other`` would otherwise shuffle both sides.

    Spark's size estimates assume that filters and joins never shrink a table, and by the time the actual size is known,
    ``other`` is already being shuffled. A materialized table has a known size and is broadcast only if it is small.
    """
    if all(estimated_bytes(side) > SMALL_BYTES for side in (other, rows)):
        return materialize(rows)
    return rows


def select_with_key(table: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``columns`` from a stored table, along with its ``id`` aliased to the foreign key name ``key``."""
    return table.select(col("id").alias(key), *columns)


def with_exists_flag(
    rows: DataFrame, column: str, table: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether ``column`` references an id in ``table``."""
    return lookup_join(rows, select_with_key(table, column), column, found=flag)


def count_by(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Count the rows for each non-null value of ``key``."""
    return rows.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias(name))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _identity_projection(
    columns: Sequence[str], lower_bounds: Mapping[str, str]
) -> list[str]:
    """Build SQL that selects ``columns`` unchanged, wrapping those in ``lower_bounds`` in a no-op ``greatest``."""
    return [
        (
            f"greatest(`{name}`, {lower_bounds[name]}) AS `{name}`"
            if name in lower_bounds
            else f"`{name}`"
        )
        for name in columns
    ]
