"""Merge-on-read tables for streaming upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.tables import TableMap
from rollbook.streaming.runner import MAX_APPEND_FOLDERS, MicroBatch


@dataclass(frozen=True)
class KeyedTable:
    """A table where micro-batches append only changed rows and reads select the highest ``revision`` per key.

    An ``additive`` table sums each key's revisions instead. In both modes, append cost depends only on batch
    size. The table is compacted after ``max_revisions`` batches, which bounds the merge work for readers.
    Rows that do not match the SQL predicate ``shown`` are internal streaming state and are hidden from readers.
    """

    name: str
    key: Sequence[str]
    schema: StructType
    additive: bool = False
    shown: str = "true"
    max_revisions: int = MAX_APPEND_FOLDERS

    @property
    def declaration(self) -> dict[str, StructType]:
        return {
            self.name: StructType([*self.schema, StructField("revision", LongType())])
        }

    def read(self, tables: TableMap) -> DataFrame:
        """Return the current row for each key, filtered by ``shown``."""
        return self.merged(tables[self.name]).filter(self.shown)

    def merged(self, revisions: DataFrame) -> DataFrame:
        """Merge ``revisions``, a subset of the table's stored rows, into one row per key."""
        value_columns = [
            name for name in self.schema.fieldNames() if name not in self.key
        ]
        agg_exprs = (
            (F.sum(name) if self.additive else max_by(name, "revision")).alias(name)
            for name in value_columns
        )
        return (
            revisions.groupBy(*self.key)
            .agg(*agg_exprs)
            .select(self.schema.fieldNames())
        )

    def upsert(self, batch: MicroBatch, updates: DataFrame) -> Outputs:
        """Upsert ``updates``, which must have one row per key. Additive tables add them to the current values."""
        revision = lit(batch.id).cast("bigint").alias("revision")
        updates = updates.select(*self.schema.fieldNames(), revision)
        if len(batch.tables.paths(self.name)) < self.max_revisions:
            return {self.name: Append(updates)}
        return {
            self.name: self.merged(updates.unionByName(batch.tables[self.name])).select(
                "*", revision
            )
        }
