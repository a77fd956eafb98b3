"""Table profiling and identity column renumbering."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from rollbook.operators.changes import union_all
from rollbook.operators.constraints import is_missing
from rollbook.operators.joins import count_by
from rollbook.operators.ordering import assign_ids
from rollbook.sources.publishing import Outputs
from rollbook.sources.schemas import STORED_TABLES, TableSpec
from rollbook.sources.tables import TableMap, Tables


def profile_columns(tables: TableMap) -> DataFrame:
    """Return the row count and missing value count for each column of every stored table."""
    return union_all(_profile_table(tables[spec.name], spec) for spec in STORED_TABLES)


def sizes(tables: Tables, table_names: Iterable[str]) -> DataFrame:
    """Return the row count and directory count for each named table."""
    return union_all(
        tables[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(tables.paths(name))).alias("folder_count"),
        )
        for name in table_names
    )


def renumber_registrations(
    registration: DataFrame, exam_results: DataFrame, start: int, step: int
) -> Outputs:
    """Assign new registration IDs in existing ID order, retaining the previous ID as ``old_id``.

    Orphaned results get a null foreign key, since the old value could now match an unrelated registration.
    """
    renumbered = assign_ids(
        registration.withColumnRenamed("id", "old_id"), ["old_id"], start, step
    )
    id_mapping = renumbered.selectExpr("old_id", "id AS registration_id")
    remapped_results = exam_results.withColumnRenamed("registration_id", "old_id").join(
        id_mapping, "old_id", "left"
    )
    return {
        "registration": renumbered.select(*registration.columns, "old_id"),
        "exam_results": remapped_results.select(exam_results.columns),
    }


def build_id_mapping(renumbered: DataFrame, exam_results: DataFrame) -> DataFrame:
    """Return each registration's old and new IDs and the number of results that reference the new ID."""
    counts = count_by(
        exam_results, "registration_id", "result_count"
    ).withColumnRenamed("registration_id", "id")
    return renumbered.join(counts, "id", "left").selectExpr(
        "old_id", "id AS new_id", "coalesce(result_count, 0) AS result_count"
    )


def _profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    column_stats = (
        struct(
            lit(spec.name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(is_missing(column)).alias("missing_count"),
        )
        for position, column in enumerate(spec.columns, 1)
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
