"""Language identification using unigram models over a shared, fixed vocabulary of subword pieces.

Each language has its own probability distribution over pieces. The likelihood of a text is summed over all possible
segmentations, which avoids bias towards any one language's segmentation. Pieces never cross word boundaries, so the sum
factorises over words and is computed once per distinct word in a batch.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    struct,
    xxhash64,
)

from rollbook.llm.arrays import factorize, slice_by_weight, segment_sums
from rollbook.llm.columns import with_struct_fields
from rollbook.llm.lattice import Lattice, PieceVocabulary
from rollbook.llm.tasks import ship_package, repartition_if_small, make_text_udf
from rollbook.llm.words import Words, split_words
from rollbook.sources.scratch import materialize, release

UNDETERMINED = "und"

# Limits the size of the model, which has one parameter per (piece, language) pair.
MAX_LANGUAGES = 500

# ASCII digits and punctuation carry little language signal, so they are treated as word separators.
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + "'"
)
_WORD_PATTERN = r"[A-Za-z'[^\x00-\x7F]]+"
_LETTER_PATTERN = r"\p{L}"

_PSEUDO_COUNT = 0.01
_BYTES_PER_LATTICE = 1 << 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """A unigram language classifier. ``log_probabilities`` has shape (pieces, languages)."""

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with shape (texts, languages)."""
        words = split_words(pc.utf8_lower(texts), _SEPARATORS)
        _, unique_indices, inverse = factorize(words.hashes())
        word_scores = np.zeros((len(self.languages), len(unique_indices)))
        for chunk, lattice in _iter_lattices(self.vocabulary, words, unique_indices):
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        return np.stack(
            [segment_sums(scores[inverse], words.bounds) for scores in word_scores],
            axis=1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predicted_ids = np.full(len(texts), len(self.languages))
        posterior = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            scores = self.log_likelihoods(texts)[has_letter] + self.log_priors
            predicted_ids[has_letter] = scores.argmax(axis=1)
            posterior[has_letter] = 1 / np.exp(
                scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays([labels, posterior], ["lang_pred", "score"])


def train_identifier(
    labelled_docs: DataFrame,
    vocabulary: PieceVocabulary,
    max_texts_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageIdentifier:
    """Fit piece probabilities for each ``lang`` by expectation-maximisation, starting from a uniform distribution.

    Training uses a hash-based sample of up to ``max_texts_per_language`` full texts; priors use all valid rows.
    Rows are ignored if ``lang`` is null or "und", or if the text has no letters. If no rows remain, the returned model
    has no languages.
    """
    valid_docs = labelled_docs.filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(
        sorted(valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values.")
    piece_counts = np.zeros((len(vocabulary.pieces), len(doc_counts)))
    if doc_counts:
        words = materialize(
            _sample_word_counts(valid_docs, doc_counts, max_texts_per_language)
        )
        for _ in range(iterations):
            piece_counts = _expected_counts(
                words, vocabulary, _log_normalize(piece_counts + _PSEUDO_COUNT)
            )
        release(words)
    log_priors = _log_normalize(np.array(list(doc_counts.values()), float))
    log_probabilities = _log_normalize(piece_counts + _PSEUDO_COUNT).astype(np.float32)
    return LanguageIdentifier(
        vocabulary, tuple(doc_counts), log_priors, log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, and its posterior probability as ``score``.

    Predictions use only the ``text`` column. The result is "und" with score 0 if the text is null or has no letters, or
    if the model has no languages. Ties go to the language whose name sorts first.
    """
    return with_struct_fields(
        repartition_if_small(docs), _prediction_column(docs, model)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` (default: any) with at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(_LETTER_PATTERN))
    scored = repartition_if_small(docs).select(
        struct("*").alias("row"), _prediction_column(docs, model).alias("result")
    )
    is_target_language = col("result.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return scored.filter(
        is_target_language & (col("result.score") >= min_score)
    ).select("row.*")


def _prediction_column(docs: DataFrame, model: LanguageIdentifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    return make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        result_type,
    )("text")


def _sample_word_counts(
    docs: DataFrame, doc_counts: dict[str, int], max_texts: int
) -> DataFrame:
    """Sample texts per language and return the ``count`` of each ``word`` by ``language`` index."""
    language_id = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    doc_count = lit([float(count) for count in doc_counts.values()])[col("language")]
    # Prefilter to slightly more than the sample size, so window partitions stay small even for very common languages.
    oversample_size = max_texts + 5 * math.sqrt(max_texts)
    return (
        docs.select(
            language_id.alias("language"),
            (xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw"),
            "text",
        )
        .filter(col("draw") * doc_count <= oversample_size)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .filter(col("rank") <= max_texts)
        .select(
            "language",
            explode(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)).alias(
                "word"
            ),
        )
        .groupBy("language", "word")
        .count()
    )


def _expected_counts(
    words: DataFrame, vocabulary: PieceVocabulary, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language (the E-step), weighting segmentations by their current probability."""
    ship_package(words.sparkSession)
    broadcast_model = words.sparkSession.sparkContext.broadcast(
        (vocabulary, log_probabilities)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, log_probs = broadcast_model.value
        expected = np.zeros(log_probs.size)
        for batch in batches:
            languages = batch["language"].to_numpy()
            counts = batch["count"].to_numpy()
            for chunk, lattice in _iter_lattices(
                vocab, split_words(batch["word"], _SEPARATORS), np.arange(len(batch))
            ):
                cells = (
                    lattice.pieces * log_probs.shape[1]
                    + languages[chunk][lattice.words]
                )
                np.add.at(
                    expected,
                    cells,
                    lattice.edge_posteriors(log_probs.take(cells))
                    * counts[chunk][lattice.words],
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    totals = (
        words.mapInArrow(count_partition, "cell bigint, uses double")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
    )
    broadcast_model.destroy()
    cells, expected = (column.to_numpy() for column in totals.columns)
    return np.bincount(cells, expected, log_probabilities.size).reshape(
        log_probabilities.shape
    )


def _iter_lattices(
    vocabulary: PieceVocabulary, words: Words, indices: np.ndarray
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_weight(
        words.ends[indices] - words.starts[indices] + 1, _BYTES_PER_LATTICE
    ):
        yield chunk, Lattice(vocabulary, *words.spelled(indices[chunk]))


def _log_normalize(counts: np.ndarray) -> np.ndarray:
    return np.log(counts / counts.sum(axis=0))
