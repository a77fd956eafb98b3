"""Streaming job runner that publishes one version of the output folder per micro-batch.

Spark replays an unfinished micro-batch with the same rows. Publishing is idempotent: a batch whose version
already exists is skipped, so all outputs stay consistent and each row is written exactly once.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.operators.changes import union_all
from rollbook.session import get_shuffle_partitions, temporary_defaults
from rollbook.sources.files import SharedPath
from rollbook.sources.publishing import Append, Output, OutputFolder, Outputs
from rollbook.sources.scratch import scratch_scope
from rollbook.sources.tables import TableFiles, Tables, open_tables

# Rows can arrive arbitrarily late, so no watermark evicts state. It must be stored on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Input bytes per shuffle partition, used to limit micro-batch size when processing a backlog.
BYTES_PER_PARTITION = 32 << 20

# Maximum number of append folders a stream keeps per table before compacting.
MAX_APPEND_FOLDERS = 16


class SourceRewrittenError(RuntimeError):
    """Raised when a source table was overwritten after streaming began, which would reprocess its old rows."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows and the table snapshot from the previous batch."""

    id: int
    rows: DataFrame
    tables: Tables


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings. Without ``follow_seconds``, the stream stops after the available files."""

    files_per_batch: int | None = None
    follow_seconds: int | None = None


class StreamRun:
    """A resumable streaming job. On the first run, the output folder must be empty or be the input folder."""

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        input_dir: str,
        output_dir: str | None,
        trigger: TriggerConfig,
    ):
        self.spark = spark
        self.pace = trigger
        self.folder = OutputFolder(spark, job, output_dir)
        self._is_restart = self.folder.version_of({"batch": "0"}) is not None
        if not self._is_restart:
            self.folder.require_current(input_dir)
        self.inputs = open_tables(spark, input_dir)
        self.tables = (
            open_tables(spark, self.folder.path) if self.folder.newest else self.inputs
        )

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream, excluding this job's own appends.

        Files added to an export are picked up immediately. Appends from other jobs are picked up on restart.
        """
        paths = [
            path for path in self.inputs.paths(table_name) if not self._wrote(path)
        ]
        self._note_sources(table_name, paths)
        reader = self.spark.readStream.schema(self.inputs[table_name].schema).option(
            "maxFileAge", "36500d"
        )
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                BYTES_PER_PARTITION * get_shuffle_partitions(self.spark),
            )
        return union_all(
            reader.parquet(pattern) for pattern in _build_glob_patterns(paths)
        )

    def publish(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], Outputs],
        new_tables: Mapping[str, StructType],
    ) -> Tables:
        """Run the stream in update mode, publish each ``process_batch`` result, and return the latest version.

        ``new_tables`` holds the schemas of tables written only by this job, which start empty.
        """
        if not self._is_restart:
            self.tables = self.tables.with_files(
                {name: TableFiles((), schema) for name, schema in new_tables.items()}
            )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            run_key = {"batch": str(batch_id)}
            if self.folder.version_of(run_key):
                # Already published, but stateful operators only commit once all rows have been consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with _enable_adaptive_execution(batch_df.sparkSession), scratch_scope(
                self.spark
            ):
                outputs = process_batch(MicroBatch(batch_id, batch_df, self.tables))
                outputs = {
                    name: self._folding(name, output)
                    for name, output in outputs.items()
                }
                self.tables = self.folder.publish(run_key, self.tables, outputs)

        interval_seconds = self.pace.follow_seconds
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .option(
                "checkpointLocation",
                f"{self.folder.path}/_checkpoints/{self.folder.job}",
            )
            .trigger(
                **(
                    {"processingTime": f"{interval_seconds} seconds"}
                    if interval_seconds
                    else {"availableNow": True}
                )
            )
        )
        # A query captures its config at startup, so the caller's session config can be restored right away.
        with temporary_defaults(self.spark, STATE_SETTINGS):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.tables

    def _wrote(self, path: str) -> bool:
        return path.startswith(f"{self.folder.path}/{self.folder.job}-")

    def _note_sources(self, table_name: str, paths: Sequence[str]) -> None:
        """Record a table's source paths, raising if a previously recorded path is no longer part of the table."""
        log_dir = (
            f"{self.folder.path}/_checkpoints/{self.folder.job}-sources/{table_name}"
        )
        log_files = SharedPath(self.spark, log_dir).names("*.json")
        previous_paths = (
            json.loads(SharedPath(self.spark, f"{log_dir}/{log_files[-1]}").read_text())
            if log_files
            else []
        )
        if not set(previous_paths) <= set(paths):
            raise SourceRewrittenError(
                f"{table_name} was rewritten after this stream began to read it; publish to a new folder."
            )
        if previous_paths != paths:
            SharedPath(self.spark, f"{log_dir}/{len(log_files):09d}.json").write_text(
                json.dumps(paths)
            )

    def _folding(self, table_name: str, output: Output) -> Output:
        """Compact small, recent folders into an append once the stream reaches its folder limit for the table.

        A folder is compacted when the combined size of newer folders reaches its own, limiting write amplification.
        """
        append_paths = list(
            takewhile(self._wrote, reversed(self.tables.paths(table_name)))
        )
        if not isinstance(output, Append) or len(append_paths) < MAX_APPEND_FOLDERS:
            return output
        sizes = [SharedPath(self.spark, path).size() for path in append_paths]
        compactable_indices = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[:index])
        ]
        return Append(output.rows, folded=max(compactable_indices, default=1) + 1)


def _build_glob_patterns(paths: Sequence[str]) -> list[str]:
    """Build one glob per file system, since the file source accepts neither multiple paths nor a plain file path."""
    paths_by_fs = defaultdict(list)
    for path in paths:
        fs_uri, relative_path = re.fullmatch(
            r"(\w[\w+.-]*:(?://[^/]*)?)/(.*)", path
        ).groups()
        paths_by_fs[fs_uri].append(re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", relative_path))
    return [
        f"{fs_uri}/{{{','.join(escaped_paths)}}}"
        for fs_uri, escaped_paths in paths_by_fs.items()
    ]


@contextmanager
def _enable_adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable AQE to handle skew in batch processing. Spark disables it for stateful streams."""
    config_key = "spark.sql.adaptive.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
