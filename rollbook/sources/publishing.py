"""Atomic, idempotent publishing of job outputs.

Each attempt writes its tables to a new directory that no version references, then commits a version
manifest once all writes have completed. Readers therefore never see an interrupted attempt, and
nothing is overwritten. The version name includes a hash of the run's identity, which lets a restart
detect a completed run. Only one job at a time may publish to a directory.
"""

import hashlib
import json
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from rollbook.functions.clock import DRY_RUN_TIME, as_utc
from rollbook.operators.changes import insert_rows, union_all
from rollbook.sources.files import SharedPath
from rollbook.sources.scratch import materialize, new_scratch_path
from rollbook.sources.tables import (
    TableFiles,
    TableMap,
    Tables,
    load_version,
    open_tables,
    save_version,
    parse_version_label,
    format_version_name,
    list_version_names,
    parse_version_number,
)


@dataclass(frozen=True)
class Append:
    """Rows to append to a table. The new version references the existing files instead of copying them.

    The table's last ``folded`` directories are compacted with the new rows into one directory that replaces them.
    """

    rows: DataFrame
    folded: int = 0


@dataclass(frozen=True)
class Report:
    """A table that is also written as text files, sorted by ``order_by`` when read in file name order.

    ``summary`` derives extra lines, such as totals, from the written ``rows``, so those are computed and stored
    only once. The ``hidden`` columns are stored only for ``summary`` and are excluded from the table schema.
    """

    rows: DataFrame
    order_by: Sequence[str]
    printed: Column | str = "line"
    summary: Callable[[DataFrame], DataFrame] | None = None
    hidden: Sequence[str] = ()


# A plain DataFrame replaces the table.
Output = DataFrame | Append | Report
Outputs = dict[str, Output]


class ConcurrentPublishError(RuntimeError):
    """Another job published to the same directory while this one was running."""


class StaleInputError(ValueError):
    """A version built on this input would revert changes already published to the output directory."""


class OutputFolder:
    """A versioned output directory, as of the start of the job that writes to it."""

    def __init__(self, spark: SparkSession, job: str, path: str | None):
        self.spark = spark
        self.job = job
        self.path = (
            new_scratch_path(spark, job)
            if path is None
            else str(SharedPath(spark, path))
        )
        version_names = list_version_names(spark, self.path)
        self.newest = version_names[-1] if version_names else None
        self._by_label = {parse_version_label(name): name for name in version_names}

    def version_of(self, run: Mapping[str, str]) -> str | None:
        """Return the name of the version published by an earlier attempt of ``run``, if any."""
        return self._by_label.get(self._label(run))

    def require_current(self, input_dir: str) -> None:
        """Raise ``StaleInputError`` if a version built on ``input_dir`` would lose changes published here."""
        if self.newest and str(SharedPath(self.spark, input_dir)) != self.path:
            raise StaleInputError(
                f"{self.path} has versions already; take it as the input, or publish to a new folder."
            )

    def publish(
        self, run: Mapping[str, str], base_tables: Tables, outputs: Outputs
    ) -> Tables:
        """Write ``outputs`` in parallel and commit them as a new version on top of ``base_tables``."""
        attempt_dir = f"{self.path}/{self.job}-{uuid4().hex[:12]}"

        def write_table(name: str) -> TableFiles:
            return _write_output(outputs[name], name, attempt_dir, base_tables)

        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(write_table), name
                )
                for name in outputs
            }
        version = base_tables.with_files(
            {name: future.result() for name, future in futures.items()}
        )

        version_number = parse_version_number(self.newest) + 1 if self.newest else 1
        if list_version_names(self.spark, self.path, version_number):
            raise ConcurrentPublishError(
                f"{self.path} gained a version during this run; start the run again."
            )
        name = format_version_name(version_number, self._label(run))
        save_version(version, self.path, name, {"job": self.job, **run})
        self.newest = name
        return version

    def _label(self, run: Mapping[str, str]) -> str:
        digest = hashlib.sha256(json.dumps(run, sort_keys=True).encode()).hexdigest()
        return f"{self.job}-{digest[:16]}"


class Run:
    """A single run of a job that publishes outputs.

    A run is identified by its job, input directory, run time and options. Restarting a published run
    with the same values reports it as ``finished``; a different run time creates a new run. It builds on
    the latest version in its output directory, or initializes an empty directory. Without ``output_dir``
    it is a dry run, whose outputs are deleted on application exit.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        input_dir: str,
        output_dir: str | None,
        run_time: datetime,
        **options: object,
    ):
        require_run_time(output_dir, run_time)
        self.folder = OutputFolder(spark, job, output_dir)
        identity = {
            "input": SharedPath(spark, input_dir),
            "run_time": as_utc(run_time),
            **options,
        }
        self._identity = {name: str(value) for name, value in identity.items()}
        version_name = self.folder.version_of(self._identity)
        self.outputs = (
            load_version(spark, self.folder.path, version_name)
            if version_name
            else None
        )

    @property
    def finished(self) -> bool:
        return self.outputs is not None

    @cached_property
    def inputs(self) -> Tables:
        self.folder.require_current(self._identity["input"])
        return open_tables(self.folder.spark, self._identity["input"])

    def publish(self, outputs: Outputs) -> None:
        self.outputs = self.folder.publish(self._identity, self.inputs, outputs)


def require_run_time(output_dir: str | None, run_time: datetime) -> None:
    """Require an explicit run time for persistent output; the default would make a new run look like a restart."""
    if output_dir is not None and run_time is DRY_RUN_TIME:
        raise ValueError("A run that publishes to a folder needs its own run_time.")


def with_outputs(tables: TableMap, outputs: Outputs) -> TableMap:
    """Return ``tables`` with the unpublished ``outputs`` applied, for use by the next step of the same run."""
    updated_tables = {
        name: (
            insert_rows(tables[name], output.rows)
            if isinstance(output, Append)
            else output
        )
        for name, output in outputs.items()
    }
    return ChainMap(updated_tables, tables)


def _write_output(
    output: Output, name: str, attempt_dir: str, base_tables: Tables
) -> TableFiles:
    df = output if isinstance(output, DataFrame) else output.rows
    path = f"{attempt_dir}/{name}.parquet"
    if isinstance(output, Append):
        paths = base_tables.paths(name)
        num_retained = len(paths) - output.folded
        to_compact = (
            [df.sparkSession.read.schema(df.schema).parquet(*paths[num_retained:])]
            if output.folded
            else []
        )
        union_all([df, *to_compact]).write.parquet(path)
        return TableFiles((*paths[:num_retained], path), df.schema)
    if isinstance(output, Report):
        return _write_report(output, path, f"{attempt_dir}/{name}.txt")
    df.write.parquet(path)
    return TableFiles((path,), df.schema)


def _write_report(report: Report, path: str, text_path: str) -> TableFiles:
    if report.summary:
        detail_rows = materialize(report.rows, keep_at=path)
        insert_rows(detail_rows.limit(0), report.summary(detail_rows)).write.mode(
            "append"
        ).parquet(path)
    else:
        report.rows.write.parquet(path)
    schema = report.rows.drop(*report.hidden).schema
    written_rows = report.rows.sparkSession.read.schema(schema).parquet(path)
    written_rows.orderBy(*report.order_by).select(report.printed).write.text(text_path)
    return TableFiles((path,), schema, text_path)
