"""Constraint validation: row-level predicates and checks that return the violating rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    typeof,
    when,
)
from pyspark.sql.types import ArrayType

from rollbook.functions.labels import any_of, explode_matching_labels
from rollbook.operators.joins import count_by, select_with_key

# Error code for a change rejected by a business rule.
RULE_VIOLATION = -20001


class ConstraintViolation(ValueError):
    """Raised when rows violate a required constraint."""


def is_missing(column: str) -> Column:
    """Return whether the value is null or an empty string."""
    value = col(column)
    return value.isNull() | ((typeof(value) == "string") & (value.cast("string") == ""))


def any_missing(columns: Iterable[str]) -> Column:
    return any_of(is_missing(column) for column in columns)


def any_too_long(byte_limits: Mapping[str, int]) -> Column:
    return any_of(octet_length(column) > limit for column, limit in byte_limits.items())


def is_orphaned(column: str, parent_exists_col: str) -> Column:
    """Return whether a foreign key references a missing parent. Null keys are always allowed."""
    return col(column).isNotNull() & ~col(parent_exists_col)


def check_primary_key(
    new_rows: DataFrame, table: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the ids in ``new_rows`` that are null, duplicated or already in ``table``, with ``extra_aggs`` per id."""
    id_counts = new_rows.groupBy("id").agg(count("*").alias("row_count"), *extra_aggs)
    return (
        id_counts.join(table.select("id", lit(True).alias("is_stored")), "id", "left")
        .fillna({"is_stored": False})
        .filter("id IS NULL OR row_count > 1 OR is_stored")
    )


def check_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per null or empty required value, with the offending column in ``column_name``."""
    missing = {column: is_missing(column) for column in columns}
    return df.filter(any_of(missing.values())).withColumn(
        "column_name", explode_matching_labels(missing)
    )


def check_length(df: DataFrame, byte_limits: Mapping[str, int]) -> DataFrame:
    """Return one row per value that exceeds its byte limit. Arrays are measured by their longest element."""

    def byte_length(column: str) -> Column:
        if isinstance(df.schema[column].dataType, ArrayType):
            return array_max(transform(column, octet_length))
        return octet_length(column)

    lengths = {column: byte_length(column) for column in byte_limits}
    length_structs = (
        struct(
            lit(column).alias("column_name"),
            lengths[column].alias("byte_length"),
            lit(limit).alias("byte_limit"),
        )
        for column, limit in byte_limits.items()
    )
    return (
        df.filter(
            any_of(lengths[column] > limit for column, limit in byte_limits.items())
        )
        .select("*", inline(array(*length_structs)))
        .filter("byte_length > byte_limit")
    )


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return the rows of ``child`` whose non-null ``column`` has no matching id in ``parent``."""
    return child.filter(col(column).isNotNull()).join(
        select_with_key(parent, column), column, "left_anti"
    )


def check_delete_restrict(
    keys: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the child rows referencing each of the distinct ``keys``, and flag referenced keys as ``restricted``.

    ``children`` maps each output count column to a DataFrame whose only column is the foreign key.
    """
    for name, child in children.items():
        keys = keys.join(count_by(child.toDF(key), key, name), key, "left")
    return keys.fillna(0, list(children)).withColumn(
        "restricted", any_of(col(name) > 0 for name in children)
    )


def with_error(
    df: DataFrame, is_invalid: Column, message: str, code: int = RULE_VIOLATION
) -> DataFrame:
    """Add ``error_code`` and ``error_message`` columns, which are null unless ``is_invalid`` is true."""
    return df.withColumns(
        {
            "error_code": when(is_invalid, code),
            "error_message": when(is_invalid, message),
        }
    )


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ConstraintViolation`` if there are any violations. Call before publishing so a failure changes no data."""
    example = violations.first()
    if example is not None:
        raise ConstraintViolation(f"{message} For example: {example.asDict()}")
