import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_identifier,
)
from rollbook.llm.lattice import Lattice, PieceVocabulary
from rollbook.llm.words import split_words
from tests.llm.support import CONFLICTING_COLUMNS, create_documents
from tests.support import collect_sorted_rows

VOCABULARY = PieceVocabulary([b" a", b"ab", b"ba", b" ab", b"abab", b"aa", b"a b"])
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SENTENCES = [
    (1, "the children were walking through the woods with their mother", "en"),
    (1, "this is what they thought about the weather", "en"),
    (None, "die Kinder gingen mit ihrer Mutter durch den großen Wald", "de"),
    (4, "das ist es, was sie über das schöne Wetter dachten", "de"),
    (5, None, "fr"),
    (6, "123", "es"),
    (7, "nobody labelled this", None),
]


def build_lattice(text: str) -> Lattice:
    words = split_words(pa.array([text]))
    return Lattice(VOCABULARY, *words.spelled(np.arange(len(words.starts))))


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ] or [[]]


@pytest.fixture(scope="module")
def identifier(spark, pieces):
    return train_identifier(create_documents(spark, SENTENCES, LABELLED_SCHEMA), pieces)


def test_forward_backward_matches_brute_force_enumeration():
    text = "ababab a baaab é"
    probabilities = np.random.default_rng(0).random((len(VOCABULARY.pieces), 2))
    likelihoods = []
    expected_counts = np.zeros(len(VOCABULARY.pieces))
    for word in text.split():
        segmentations = enumerate_segmentations(f" {word}".encode())
        weights = np.array(
            [probabilities[segmentation].prod(axis=0) for segmentation in segmentations]
        )
        likelihoods.append(weights.sum(axis=0))
        for segmentation, weight in zip(segmentations, weights[:, 0]):
            np.add.at(expected_counts, segmentation, weight / likelihoods[-1][0])

    lattice = build_lattice(text)
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    posteriors = lattice.edge_posteriors(np.log(probabilities[lattice.pieces, 0]))
    assert np.bincount(
        lattice.pieces, posteriors, len(expected_counts)
    ) == pytest.approx(expected_counts)


def test_long_word_likelihood_does_not_underflow():
    log_probabilities = np.full((len(VOCABULARY.pieces), 1), math.log(1e-9))
    assert build_lattice("z" * 9999).log_likelihoods(log_probabilities)[
        0, 0
    ] == pytest.approx(10_000 * math.log(1e-9))


def test_prediction_uses_full_text_and_ignores_label(spark, identifier):
    expected_languages = {
        None: "und",
        "": "und",
        "12 ... 😀": "und",
        "THEY WERE WALKING!!": "en",
        "über den Wald": "de",
        "die Mutter " * 1000 + "with the weather " * 100_000: "en",
    }
    rows = [(None, text, "fr") for text in expected_languages] * 2
    predictions = identify_languages(
        create_documents(spark, rows, LABELLED_SCHEMA), identifier
    ).collect()
    assert identifier.languages == ("de", "en") and len(predictions) == len(rows)
    for row in predictions:
        assert row.lang_pred == expected_languages[row.text]
        assert row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1


def test_language_filter_preserves_matching_rows(spark, identifier):
    docs_df = create_documents(
        spark,
        [(1, "with their mother"), (2, "mit ihrer Mutter"), (3, "404"), (4, None)],
    )
    assert collect_sorted_rows(filter_by_language(docs_df, identifier), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, identifier, languages=["de"])
    ) == [(2, "mit ihrer Mutter", *["extra"] * len(CONFLICTING_COLUMNS))]


def test_ties_break_alphabetically_and_are_filtered_out(spark, pieces):
    docs_df = create_documents(
        spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA
    )
    identifier = train_identifier(docs_df, pieces, iterations=1)
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, identifier), "lang_pred", "score"
        )
        == [("a", 0.5)] * 2
    )
    assert filter_by_language(docs_df, identifier).isEmpty()


def test_predicts_undetermined_without_training_data(spark, pieces):
    empty_df = create_documents(spark, [], LABELLED_SCHEMA)
    docs_df = create_documents(spark, SENTENCES[-2:], LABELLED_SCHEMA)
    identifier = train_identifier(empty_df, pieces)
    assert identify_languages(empty_df, identifier).isEmpty()
    assert (
        collect_sorted_rows(
            identify_languages(docs_df, identifier), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, identifier), "doc_id") == [
        (7,)
    ]


def test_accuracy_on_held_out_documents(spark, sample):
    labels = dict(
        collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "lang")
    )
    predictions = jobs.predicted_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
