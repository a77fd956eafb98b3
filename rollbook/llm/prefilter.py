"""Semi-join with a bitmap prefilter that avoids shuffling most of a large table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, shiftright, xxhash64

from rollbook.llm.tasks import ship_package

# Number of 64-bit words in the bitmap (16 MB).
_MASKS = 1 << 21


def prefiltered_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` on all columns of ``keys``, for key sets that are too large to broadcast.

    Each key sets one bit in a fixed-size bitmap (a single-hash Bloom filter), and only rows whose bit is set are
    joined. Too many keys saturate the bitmap and make the filter ineffective, but the result remains correct.
    """
    ship_package(rows.sparkSession)
    bit = pmod(xxhash64(*keys.columns), lit(64 * _MASKS))
    masks_df = (
        keys.select(bit.alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
    )
    word_indices, masks = (column.to_numpy() for column in masks_df.toArrow().columns)
    bitmap = np.zeros(_MASKS, np.int64)
    bitmap[word_indices] = masks
    broadcast_bitmap = rows.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_set(bits: pa.Array) -> pa.Array:
        word_idx, bit_offset = np.divmod(bits.to_numpy(), 64)
        return pa.array((broadcast_bitmap.value[word_idx] >> bit_offset) & 1 == 1)

    return rows.filter(is_set.asNondeterministic()(bit)).join(
        keys.distinct(), keys.columns, "left_semi"
    )
