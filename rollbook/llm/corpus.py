"""Input tables for the corpus jobs. Each is a ``<name>.parquet`` file or directory under one input directory."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.tables import require_all_columns

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}
DOCUMENT_COLUMNS = [column.split()[0] for column in SCHEMAS["documents"].split(",")]


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns raise an error; an empty directory yields no rows."""
    return require_all_columns(
        spark.read.schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")
    )
