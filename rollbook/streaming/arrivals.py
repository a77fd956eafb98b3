"""Deduplication for at-least-once streams, where duplicates may arrive arbitrarily late."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from rollbook.operators.joins import fetch_by_keys, filter_by_keys
from rollbook.sources.scratch import materialize


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first arrives. Requires update output mode.

    ``dropDuplicates`` would send every duplicate of a row to one task, whereas partial aggregation combines them before
    the shuffle. In a stream, ``current_timestamp()`` identifies the micro-batch and is stable across retries. A row is
    new as long as it has only one distinct batch timestamp, so the clock does not need to be monotonic.
    """
    is_new = (F.min("batch") == F.max("batch")).alias("is_new")
    timestamped_stream = stream.withColumn("batch", current_timestamp())
    return (
        timestamped_stream.groupBy(stream.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def filter_unpublished(
    df: DataFrame, published: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the micro-batch rows whose key is not in ``published``. The first key column prunes the scan."""
    df = materialize(df)
    existing_keys = filter_by_keys(
        fetch_by_keys(published.select(*key_columns), df.select(key_columns[0])),
        df.select(*key_columns),
    )
    return df.join(existing_keys, list(key_columns), "left_anti").select(df.columns)
