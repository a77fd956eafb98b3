"""Read tables from an export directory or a versioned output directory.

An export directory contains ``<table>.parquet`` for each table. An output directory contains numbered
versions, each a small JSON manifest that lists the files of every published table and points to the
exports for the rest. Any job accepts either layout as input.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from rollbook.sources.files import SharedPath
from rollbook.sources.schemas import AUDIT_TRAIL, TABLE_SPECS

VERSIONS_DIR = "_versions"

# Input type for business rules: a ``Tables`` instance or a plain dict of DataFrames from any other source.
TableMap = Mapping[str, DataFrame]


class SchemaMismatchError(ValueError):
    """A declared column is missing from an export or has the wrong type."""

    def __init__(self, path: str, column: StructField, found: str):
        super().__init__(
            f"{path}: {column.name} should be {column.dataType.simpleString()} but is {found}"
        )


@dataclass(frozen=True)
class TableFiles:
    """A published table's data directories (oldest first), latest schema and optional text output path."""

    paths: tuple[str, ...]
    schema: StructType
    text_path: str | None = None


class Tables(TableMap):
    """A mapping of table names to DataFrames for a single version.

    Each table's files are listed once, so all steps of a job see the same snapshot, even of a growing feed.
    Reading an export that is missing a declared column raises ``SchemaMismatchError``.
    """

    def __init__(
        self, spark: SparkSession, exports: str, published: Mapping[str, TableFiles]
    ):
        self.spark = spark
        self.exports = exports
        self.published = published
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            schema = (
                TABLE_SPECS[name].schema
                if name in TABLE_SPECS
                else self.published[name].schema
            )
            df = self._scan(self.paths(name), schema)
            self._scans[name] = (
                df if name in self.published else require_all_columns(df)
            )
        return self._scans[name]

    def __contains__(self, name: object) -> bool:
        return name in TABLE_SPECS or name in self.published

    def __iter__(self) -> Iterator[str]:
        return iter({**TABLE_SPECS, **self.published})

    def __len__(self) -> int:
        return len({**TABLE_SPECS, **self.published})

    def paths(self, name: str) -> tuple[str, ...]:
        """Return a table's data paths. The audit trail starts empty, so its export is optional."""
        if name in self.published:
            return self.published[name].paths
        path = f"{self.exports}/{name}.parquet"
        if name not in TABLE_SPECS or (
            name == AUDIT_TRAIL.name and not SharedPath(self.spark, path).exists()
        ):
            return ()
        return (path,)

    def annotated(self, name: str) -> DataFrame:
        """Read a table with its annotation columns, which are null for rows written without them."""
        annotations = TABLE_SPECS[name].annotations if name in TABLE_SPECS else []
        return self._scan(
            self.paths(name), StructType([*annotations, *self[name].schema])
        )

    def last_written(self, name: str) -> DataFrame:
        """Read the rows from a table's latest write, including any metadata columns the job added."""
        files = self.published[name]
        return self._scan(files.paths[-1:], files.schema)

    def with_last_append_marked(self, name: str) -> DataFrame:
        """Read a declared table with an ``is_new`` column that flags rows from the latest append."""
        *previous_paths, latest_path = self.published[name].paths
        existing_rows = self._scan(previous_paths, TABLE_SPECS[name].schema).withColumn(
            "is_new", lit(False)
        )
        return existing_rows.union(
            self._scan([latest_path], TABLE_SPECS[name].schema).withColumn(
                "is_new", lit(True)
            )
        )

    def verify(self, name: str) -> None:
        """Validate that every declared column exists with its exact type. Directories without files are skipped."""
        for path in self.paths(name):
            try:
                actual_types = dict(self.spark.read.parquet(path).dtypes)
            except AnalysisException as error:
                if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                    raise
                continue
            for column in TABLE_SPECS[name].schema:
                if actual_types.get(column.name) != column.dataType.simpleString():
                    raise SchemaMismatchError(
                        path, column, actual_types.get(column.name, "missing")
                    )

    def create_views(self, *names: str) -> None:
        """Register each table as a temporary view with the same name."""
        for name in names:
            self[name].createOrReplaceTempView(name)

    def with_files(self, updated_files: Mapping[str, TableFiles]) -> "Tables":
        return Tables(self.spark, self.exports, {**self.published, **updated_files})

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, schema)
        )


def open_tables(spark: SparkSession, folder: str, version: int | None = None) -> Tables:
    """Open the tables in ``folder`` at ``version``. Defaults to the latest version, or the exports if there is none."""
    version_names = list_version_names(spark, folder, version)
    if version is not None and not version_names:
        raise FileNotFoundError(f"{folder} has no version {version}")
    return (
        load_version(spark, folder, version_names[-1])
        if version_names
        else Tables(spark, str(SharedPath(spark, folder)), {})
    )


def require_all_columns(df: DataFrame) -> DataFrame:
    """Return ``df`` after checking its first and last Parquet files for missing columns, which Spark reads as null."""
    files = df._jdf.inputFiles()
    for path in {files[0], files[len(files) - 1]} if len(files) else ():
        file_columns = {
            name.lower()
            for name in SharedPath(df.sparkSession, unquote(path)).parquet_columns()
        }
        for column in df.schema:
            if column.name not in file_columns:
                raise SchemaMismatchError(path, column, "missing")
    return df


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


def create_table_from_rows(
    spark: SparkSession, name: str, rows: Iterable[Sequence[Any] | dict[str, Any]]
) -> DataFrame:
    """Create a DataFrame with a declared table's schema from tuples of all columns or dicts of a subset."""
    return spark.createDataFrame(list(rows), TABLE_SPECS[name].schema)


def list_version_names(
    spark: SparkSession, folder: str, number: int | None = None
) -> list[str]:
    """List the version manifest names in ``folder``, oldest first, optionally filtered by version ``number``."""
    return SharedPath(spark, f"{folder}/{VERSIONS_DIR}").names(
        "*.json" if number is None else format_version_name(number, "*")
    )


def format_version_name(number: int, label: str) -> str:
    return f"{number:09d}-{label}.json"


def parse_version_number(name: str) -> int:
    return int(name.partition("-")[0])


def parse_version_label(name: str) -> str:
    return name.partition("-")[2].removesuffix(".json")


def load_version(spark: SparkSession, folder: str, name: str) -> Tables:
    manifest = json.loads(
        SharedPath(spark, f"{folder}/{VERSIONS_DIR}/{name}").read_text()
    )
    published = {
        table: TableFiles(
            tuple(files["paths"]),
            StructType.fromJson(files["schema"]),
            files["text_path"],
        )
        for table, files in manifest["tables"].items()
    }
    return Tables(spark, manifest["exports"], published)


def save_version(
    tables: Tables, folder: str, name: str, run: Mapping[str, str]
) -> None:
    published = {
        table: {
            "paths": files.paths,
            "schema": files.schema.jsonValue(),
            "text_path": files.text_path,
        }
        for table, files in tables.published.items()
    }
    manifest = {"run": run, "exports": tables.exports, "tables": published}
    SharedPath(tables.spark, f"{folder}/{VERSIONS_DIR}/{name}").write_text(
        json.dumps(manifest, indent=1)
    )
