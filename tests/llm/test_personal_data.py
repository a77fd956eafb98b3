"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.crf import LinearChainCRF
from rollbook.llm.personal_data import find_personal_data, predict_spans, train_tagger
from rollbook.llm.personal_data_examples import generate_examples
from tests.llm.support import EDGE_CASE_ROWS, create_documents, sort_nulls_first
from tests.support import create_dataframe, collect_sorted_rows

FRAGMENTS = [
    *"@@..-+ ()_é😀\n",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "1.2.",
    "4111 1111 ",
    "11111111",
    "+1 ",
    "555-0100",
]


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def is_valid_card(match: str) -> bool:
        luhn_digits = "".join(
            str(int(digit) << i % 2)
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_examples(spark))


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([3, 1, 6, 2])
    crf = LinearChainCRF(np.zeros((1, 3)), rng.normal(size=(3, 3)))
    emissions = 3 * rng.normal(size=(lengths.sum(), 3))
    best_labels = []
    label_marginals = np.zeros_like(emissions)
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = np.array(
            [(0, *path, 0) for path in product(range(3), repeat=len(positions))]
        )
        weights = np.exp(
            emissions[positions, paths[:, 1:-1]].sum(1)
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        best_labels += paths[weights.argmax(), 1:-1].tolist()
        np.add.at(
            label_marginals,
            (positions, paths[:, 1:-1]),
            weights[:, None] / weights.sum(),
        )
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    assert crf.viterbi(emissions, lengths).tolist() == best_labels
    assert not np.array(best_labels)[crf.surely_outside(emissions)].any()
    assert crf.marginals(emissions, lengths) == (
        pytest.approx(label_marginals),
        pytest.approx(transition_counts),
    )


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_examples(spark, rows=1000, seed=99).toArrow()
    expected = {
        (row, *span.values())
        for row, spans in enumerate(examples["spans"].to_pylist())
        for span in spans
    }
    predicted = {
        (row, *span)
        for row, span in predict_spans(examples["text"].combine_chunks(), tagger)
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("Größe 😀: ring (202) 555-0143 after lunch.", [("phone", "(202) 555-0143")]),
        (
            "Write to jane [at] example [dot] org, please",
            [("email", "jane [at] example [dot] org")],
        ),
        (
            "It was paid by 1234 5678 9012 3456 yesterday",
            [("card", "1234 5678 9012 3456")],
        ),
        (
            "seen from 192.0.2.17 1234567890123456 twice",
            [("ip", "192.0.2.17"), ("card", "1234567890123456")],
        ),
        (
            "Released under version 2.0. on 2024-03-01 at 12:30 for $1,299.00 (see pages 12-15).",
            [],
        ),
    ],
)
def test_tagger_detects_pii_missed_by_rules_and_ignores_other_numbers(
    tagger, text, found
):
    spans = [
        span
        for row, span in predict_spans(pa.array(["call +1", text, "555-0100"]), tagger)
        if row == 1
    ]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == found
    assert spans == [span for _, span in predict_spans(pa.array([text]), tagger)]


def test_preserves_all_rule_matches(spark, tagger):
    rng = np.random.default_rng(5)
    rows = [(id, "".join(rng.choice(FRAGMENTS, 150))) for id in range(300)]
    rows += [*EDGE_CASE_ROWS, (300, "é word " * 200_000 + "last@example.com")]
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.by_rule])
        for row in find_personal_data(create_documents(spark, rows), tagger).collect()
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (id, find_reference_spans(text)) for id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert find_personal_data(create_documents(spark, []), tagger).isEmpty()


def test_training_accepts_empty_or_null_examples_and_enforces_row_limit(spark):
    for rows in [[], [(None, None), ("text", [None, ("email", None, 4)])]]:
        examples_df = create_dataframe(
            spark,
            rows,
            "text string, spans array<struct<kind: string, start: int, end: int>>",
        )
        assert (
            list(
                predict_spans(
                    pa.array(["a@example.com", None]), train_tagger(examples_df)
                )
            )
            == []
        )
    with pytest.raises(ValueError, match="over 5 rows"):
        train_tagger(generate_examples(spark, rows=6), max_examples=5)


def test_report_hashes_rule_spans_and_does_not_flag_clean_documents(spark, sample):
    texts = dict(
        collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    report = jobs.personal_data_report(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        unvalidated_cards = [
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b\d{16}\b", texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert set(row.spans.split(",")) - {""} == {
            *serialized_spans,
            *unvalidated_cards,
        }
