"""Test helpers for building small exports and comparing results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rollbook
from rollbook.sources.schemas import TABLE_SPECS
from rollbook.sources.scratch import new_scratch_path
from rollbook.sources.tables import Tables

# DuckDB reference query for each job's result, keyed by job name.
SQL_STATEMENTS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in Path(rollbook.__file__).parent.rglob("*.sql")
}


def write_rows(path: Path, table_name: str, rows: Iterable) -> None:
    """Write rows (full tuples or partial dicts) to one Parquet file using the table's declared schema."""
    spec = TABLE_SPECS[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(spec.columns) for record in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def write_exports(export_dir: Path, **tables: Iterable) -> str:
    """Write Parquet exports and return their directory. Omitted tables, except audit_trail, are written empty."""
    for table_name in TABLE_SPECS.keys() - {"audit_trail"} | tables.keys():
        write_rows(
            export_dir / f"{table_name}.parquet" / "part-0.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(export_dir)


def create_dataframe(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not require a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def printed(tables: Tables, report_name: str) -> list[str]:
    """Read the lines of a published report's text part files in filename order."""
    report_dir = Path(urlparse(tables.published[report_name].text_path).path)
    return [
        line
        for part in sorted(report_dir.glob("part-*"))
        for line in part.read_text("utf-8").split("\n")[:-1]
    ]


def list_scratch_tables(spark: SparkSession) -> list[Path]:
    """List the intermediate tables in the current scratch scope."""
    return list(Path(urlparse(new_scratch_path(spark, "unused")).path).parent.iterdir())


def run_duckdb_query(export_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against a directory of exports."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SPECS.keys() - {"audit_trail"}:
            path = Path(export_dir) / f"{table_name}.parquet"
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    table = _to_arrow(table)
    rows = zip(*(table[column].to_pylist() for column in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, order and types match, and that rows match as a multiset (floats to nine decimals)."""
    actual = _to_arrow(actual)
    assert [(column.name, column.type) for column in actual.schema] == [
        (column.name, column.type) for column in expected.schema
    ]
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (unexpected[:5], missing[:5]) == ([], [])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _to_row_multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
