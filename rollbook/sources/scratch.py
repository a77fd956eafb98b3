"""Intermediate data, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor, so losing one costs only the tasks that it was running.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rollbook.session import temporary_defaults
from rollbook.sources.files import TemporaryFolder

# A table's shuffle files are never read after it is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)
_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Allocate a unique path on shared storage, deleted when the application or ``scratch_scope`` exits."""
    return _get_current_folder(spark).new_path(label)


def new_application_path(spark: SparkSession, label: str) -> str:
    """Allocate a scratch path that lasts until application exit, regardless of any ``scratch_scope``."""
    return _get_application_folder(spark).new_path(label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's intermediate data on exit. Intended for long-running applications."""
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def materialize(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    keep_at: str | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating lineage so later steps reuse the result.

    Unlike ``checkpoint()``, this gives the optimizer accurate size statistics and supports column
    pruning and predicate pushdown. ``options`` are passed to the Parquet writer.
    If the rows are also a job output, set ``keep_at`` to a new path; ``release`` never deletes it.
    """
    spark = rows.sparkSession
    path = keep_at or new_scratch_path(spark, "table")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).options(**options or {})
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        writer.parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    if not keep_at:
        _materialized_paths[materialized] = _get_current_folder(spark), path
    return materialized


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return them with the aggregate ``metrics`` observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def release(*tables: DataFrame) -> None:
    """Delete the scratch files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_paths:
            folder, path = _materialized_paths.pop(table)
            folder.discard_path(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(
            spark, _get_checkpoint_dir(spark)
        )
    return _application_folders[app_id]
