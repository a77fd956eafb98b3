"""Run NumPy code in Spark tasks on size-bounded blocks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import rollbook
from rollbook.llm.arrays import slice_by_weight
from rollbook.operators.joins import estimated_bytes
from rollbook.sources.files import SharedPath
from rollbook.sources.scratch import new_application_path

# Bytes of text a task processes at once. Intermediate arrays can use up to 40 times as much memory.
BLOCK_BYTES = 4 << 20

# Operations that do not benefit from large blocks run faster when their arrays fit in the CPU cache.
CACHED_BYTES = 1 << 20

# Spark's default text batches take tens of megabytes, which both the JVM and Python would reallocate for each batch.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CACHED_BYTES)}

# Per-row overhead, so that blocks of empty texts are also bounded.
ROW_BYTES = 16

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so executors can import it without having it installed."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(rollbook.__file__).parent
    if app_id in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_application_path(spark, 'code')}.zip"
    SharedPath(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(app_id)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has less than one block per core. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimated_bytes(df) < parallelism * BLOCK_BYTES
        else df
    )


def compact_for_write(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is much smaller than the corpus so it writes at most one file per core.

    This is a no-op when adaptive query execution is configured to coalesce partitions automatically.
    """
    spark = df.sparkSession
    aqe_conf_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    if all(spark.conf.get(key).lower() == "true" for key in aqe_conf_keys):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array | list], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one block of texts at a time and expects one value per text.

    Additional columns are sliced at the same boundaries. The UDF is marked nondeterministic only to stop Spark from
    evaluating it twice, once in a filter and again for the rows that pass.
    """
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        slices = slice_by_weight(_estimate_row_bytes(columns[0]), BLOCK_BYTES)
        return pa.concat_arrays(
            [
                pa.array(func(*(column[part] for column in columns)), arrow_type)
                for part in slices
            ]
        )

    return apply_in_blocks.asNondeterministic()


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches so that each has at most ``max_bytes`` of ``text`` or is a single row."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        blocks = [
            combined[part]
            for part in slice_by_weight(
                _estimate_row_bytes(combined["text"]), max_bytes
            )
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
