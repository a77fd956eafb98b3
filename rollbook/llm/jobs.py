"""Jobs that run each operator on a directory of input tables with production parameters."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from rollbook.llm import (
    decontamination,
    language_id,
    language_model,
    line_dedup,
    ngram_join,
    packing,
    personal_data,
    secret_scan,
    site_templates,
)
from rollbook.llm.columns import in_fold, format_spans
from rollbook.llm.corpus import read_table
from rollbook.llm.personal_data_examples import generate_examples
from rollbook.llm.vocabularies import (
    END_OF_DOCUMENT,
    load_language_vocabulary,
    load_training_encoder,
)


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out one of seven folds."""
    return language_model.score_texts(
        read_table(spark, input_dir, "documents"), held_out=in_fold(2, 7)
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return one row per chunk, with a checksum of its token IDs."""
    docs = read_table(spark, input_dir, "documents")
    chunks = packing.pack_documents(
        docs, load_training_encoder(tokenizer_dir), END_OF_DOCUMENT
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of near-duplicate documents, using three-word shingles and 90% similarity."""
    return ngram_join.near_duplicate_groups(
        read_table(spark, input_dir, "documents"), words=3, similarity=0.9
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every document after removing lines that are near-duplicates of an earlier line in the corpus."""
    docs = line_dedup.remove_repeated_lines(read_table(spark, input_dir, "documents"))
    return docs.select(
        "doc_id",
        "text",
        "n_lines",
        size("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def predicted_languages(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Train a language identifier, holding out one of four folds, and predict the language of every document."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language_id.train_identifier(
        docs.filter("NOT held_out"), load_language_vocabulary(tokenizer_dir)
    )
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report documents that contain benchmark items, with the question and answer overlap of each match."""
    items = decontamination.split_items(read_table(spark, input_dir, "benchmark"))
    return decontamination.find_leaks(read_table(spark, input_dir, "documents"), items)


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a digest of the rule-based matches."""
    found = secret_scan.find_secrets(read_table(spark, input_dir, "documents"))
    return _build_span_report(
        found,
        F.filter("spans", lambda span: span.kind != secret_scan.RANDOM_KIND),
        secret_scan.RULES,
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document, with counts and a digest of the rule-based matches."""
    tagger = personal_data.train_tagger(generate_examples(spark))
    found = personal_data.find_personal_data(
        read_table(spark, input_dir, "documents"), tagger
    )
    return _build_span_report(
        found, F.filter("spans", lambda span: span.by_rule), personal_data.KINDS
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing site template boilerplate."""
    pages = site_templates.extract_main_text(read_table(spark, input_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "n_template_subtrees")


def _build_span_report(
    found: DataFrame, rule_spans: Column, kinds: Iterable[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return found.select(
        "doc_id",
        *map(count_spans, kinds),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
