"""Inserts, updates and deletes as DataFrame transformations that return the updated table."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when


def insert_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Append ``new_rows`` to ``table``, filling missing columns with null and dropping extra columns."""
    return table.unionByName(new_rows, allowMissingColumns=True).select(table.columns)


def update_rows(table: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Apply the values in ``updates``, including nulls, to the rows with a matching ``key``.

    ``updates`` must have one row per key. Unmatched keys are ignored. An optional boolean column
    ``set_<name>`` restricts the update of ``<name>`` to rows where it is true. Any other column
    missing from the table is added, and is null for unmatched rows.
    """
    update_cols = [
        name for name in updates.columns if name in table.columns and name != key
    ]
    flag_cols = [f"set_{name}" for name in update_cols]
    new_cols = [
        name
        for name in updates.columns
        if name not in table.columns and name not in flag_cols
    ]
    updates = updates.select(
        key,
        *new_cols,
        *(col(name).alias(f"_new_{name}") for name in update_cols),
        *(
            col(flag) if flag in updates.columns else lit(True).alias(flag)
            for flag in flag_cols
        ),
    )
    values = {
        name: when(col(f"set_{name}"), col(f"_new_{name}")).otherwise(col(name))
        for name in update_cols
    }
    return (
        table.join(updates, key, "left")
        .withColumns(values)
        .select(*table.columns, *new_cols)
    )


def delete_rows(table: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Remove the rows whose ``key`` appears in the single-column DataFrame ``keys``."""
    return table.join(keys.toDF(key), key, "left_anti").select(table.columns)


def count_affected_rows(table: DataFrame, keys: DataFrame) -> DataFrame:
    """For each value in the single-column DataFrame ``keys``, count its occurrences and the rows with that id."""
    change_counts = (
        keys.toDF("key_id").groupBy("key_id").agg(count("*").alias("change_count"))
    )
    existing_keys = table.select(
        col("id").alias("key_id"), lit(1).cast("bigint").alias("rows_hit")
    )
    return change_counts.join(existing_keys, "key_id", "left").fillna({"rows_hit": 0})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
