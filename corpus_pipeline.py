"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input directory. All stages except the last
return only the columns of the ``documents`` schema. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from rollbook.llm import decontamination, language_id, line_dedup, ngram_join, packing
from rollbook.llm.corpus import DOCUMENT_COLUMNS, read_table
from rollbook.llm.vocabularies import (
    END_OF_DOCUMENT,
    load_language_vocabulary,
    load_training_encoder,
)
from rollbook.sources.scratch import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents it cannot classify confidently.

    Null texts and texts with no letters are dropped. Documents with no ``lang`` are classified like any other.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return language_id.filter_by_language(
        docs, language_id.train_identifier(docs, load_language_vocabulary())
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that have no words left as a result.

    ``n_chars`` is recomputed. Texts that were already blank or null are kept unchanged.
    """
    deduplicated = line_dedup.remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return (
        deduplicated.filter((size("removed_lines") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per cluster at 80% five-word shingle similarity. Identical rows are also deduplicated."""
    return ngram_join.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), words=5, similarity=0.8
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    items = decontamination.split_items(read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs.select(DOCUMENT_COLUMNS), items)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, one row per chunk with its ids. Null text is treated as empty."""
    return packing.pack_documents(docs, load_training_encoder(), END_OF_DOCUMENT)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
