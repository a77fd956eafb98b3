import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm import jobs
from rollbook.llm.language_model import Smoothing, score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents,
    sort_nulls_first,
    generate_words,
    words,
)
from tests.support import collect_sorted_rows


class ReferenceModel:
    """Reference language model that applies the smoothing formula recursively to n-gram counts."""

    def __init__(self, texts, order: int, smoothing: Smoothing):
        self.order, self.smoothing = order, smoothing
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        self.histories = Counter()
        for ngram, count in self.counts.items():
            self.histories[ngram[:-1]] += count
        self.tokens = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text):
        tokens = ["start", *words(text), "end"]
        return [
            tuple(tokens[max(0, stop - self.order) : stop])
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram) -> float:
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (history_count + len(self.tokens) + 1)
        backoff_mass = self.smoothing.prior + self.smoothing.ratio * history_count
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            history_count + backoff_mass
        )

    def row(self, text):
        ngrams = self.ngrams(text)
        n_in_vocab = sum(ngram[-1:] in self.counts for ngram in ngrams)
        scores = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return len(ngrams), n_in_vocab, self.histories[()], *scores


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    smoothing = Smoothing(prior=2, ratio=0.3)
    rows = [
        (id, " ".join(generate_words(rng, rng.randint(1, 90), 12 + id)))
        for id in range(40)
    ]
    rows += [*EDGE_CASE_ROWS, (40, " ".join(generate_words(rng, 20_000)))]
    held_out = {id for id, _ in rows if id is not None and id % 3 == 0}
    model = ReferenceModel(
        [text for id, text in rows if id not in held_out], order, smoothing
    )
    scored_df = score_texts(
        create_documents(spark, rows), col("doc_id") % 3 == 0, order, smoothing
    )
    expected = sort_nulls_first(
        (id, id in held_out, *model.row(text)) for id, text in rows
    )
    assert collect_sorted_rows(scored_df) == [
        (*row[:5], *(pytest.approx(score, rel=1e-9) for score in row[5:]))
        for row in expected
    ]


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b b", ""], 3, Smoothing())
    for history in [
        ("start",),
        ("start", b"a"),
        (b"a", b"b"),
        (b"c", b"c"),
        (b"new", b"b"),
    ]:
        assert sum(
            model.probability((*history, token)) for token in [*model.tokens, "unknown"]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    assert collect_sorted_rows(
        score_texts(create_documents(spark, [(1, "a b")]), lit(True))
    ) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(create_documents(spark, [])).isEmpty()


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    base_score, score = (
        jobs.language_model_scores(spark, sample)
        .filter("held_out")
        .groupBy()
        .sum("base_score", "score")
        .first()
    )
    assert 0.9 * base_score < score < 0
