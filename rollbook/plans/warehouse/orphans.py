"""Quarantine rows that reference a missing parent, directly or transitively."""

from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit, when

from rollbook.operators.changes import union_all
from rollbook.operators.constraints import (
    check_foreign_key,
    is_orphaned,
    require_no_violations,
)
from rollbook.operators.graphs import propagate_labels
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import sized_shuffles
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.schemas import AUDIT_TRAIL, STORED_TABLES, TableSpec
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import TableMap, Tables

_SPECS = {spec.name: spec for spec in STORED_TABLES if spec is not AUDIT_TRAIL}


def quarantine(tables: TableMap) -> Outputs:
    """Split each table into valid and quarantined rows, verifying that the valid rows satisfy all foreign keys."""
    parents = {
        name: set(spec.foreign_keys.values()) - {name} for name, spec in _SPECS.items()
    }
    inputs = [tables[name] for name in _SPECS]
    tables_with_distance: dict[str, DataFrame] = {}
    for name in TopologicalSorter(parents).static_order():
        tables_with_distance[name] = tables[name].withColumn(
            "distance", lit(None).cast("int")
        )
        if _SPECS[name].foreign_keys:
            with sized_shuffles(*inputs):
                tables_with_distance[name] = materialize(
                    _with_orphan_distance(_SPECS[name], tables_with_distance)
                )

    valid_tables = {
        name: df.filter("distance IS NULL").drop("distance")
        for name, df in tables_with_distance.items()
    }
    violations = union_all(
        check_foreign_key(valid_tables[name], column, valid_tables[parent]).select(
            lit(f"{name}.{column}").alias("reference"), "id"
        )
        for name, spec in _SPECS.items()
        for column, parent in spec.foreign_keys.items()
    )
    with sized_shuffles(*inputs):
        require_no_violations(violations, "A row that was to be kept has no parent.")
    quarantine_outputs = {
        f"quarantined_{name}": Append(
            tables_with_distance[name].filter("distance IS NOT NULL")
        )
        for name in _get_child_tables()
    }
    return {**valid_tables, **quarantine_outputs}


def read_last_quarantined(tables: Tables) -> DataFrame:
    return union_all(
        tables.last_written(f"quarantined_{name}").selectExpr(
            f"'{name}' AS table_name", "id AS row_id", "distance"
        )
        for name in _get_child_tables()
    )


def _get_child_tables() -> list[str]:
    return [name for name, spec in _SPECS.items() if spec.foreign_keys]


def _with_orphan_distance(spec: TableSpec, tables_with_distance: TableMap) -> DataFrame:
    """Compute each row's ``distance`` from a missing parent: 0 for direct orphans, null for valid rows.

    Distances must already be computed for all parent tables other than this one.
    """
    df = tables_with_distance[spec.name]
    for column, parent in spec.foreign_keys.items():
        df = lookup_join(
            df,
            tables_with_distance[parent].selectExpr(
                f"id AS {column}", "distance AS above"
            ),
            column,
            found="stored",
        )
        distance_via_key = when(is_orphaned(column, "stored"), 0).otherwise(
            col("above") + 1
        )
        df = df.select(
            *spec.columns, least("distance", distance_via_key).alias("distance")
        )
    for column in (
        column for column, parent in spec.foreign_keys.items() if parent == spec.name
    ):
        propagated_distances = propagate_labels(
            df.selectExpr("id AS source", f"{column} AS target").dropna(),
            df.selectExpr("id AS source", "distance AS own").dropna(),
        )
        min_distances = propagated_distances.groupBy(col("source").alias("id")).agg(
            expr("int(min(own + distance)) AS distance")
        )
        df = lookup_join(df.drop("distance"), min_distances, "id")
    return df
