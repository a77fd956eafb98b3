"""Tests for secret scanning. All keys and passwords are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, inline

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.secret_scan import ENCODINGS, find_secrets, score_randomness
from tests.llm.support import EDGE_CASE_ROWS, create_documents, sort_nulls_first
from tests.support import create_dataframe, collect_sorted_rows

FRAGMENTS = [
    *(
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ),
    *("AKIA", "EXAMPLE", "0123abcd", "deadbeef", "short", "x+/_.=-", "token=secret = "),
]
NON_SECRET_STRINGS = [
    "AbstractSingletonProxyFactoryBean2",
    "src/main/resources/templates/page2/index",
    "the_quick_brown_fox_jumps_over_2_dogs",
    "0123456789abcdef0123456789abcdef",
    "deadbeefdeadbeefdeadbeef0",
    "XXXXXXXXXXXXXXXXXXXXXXX1",
    "a1a1a1a1a1a1a1a1a1a1a1a1",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "donaudampfschifffahrtsgesellschaft",
]


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_keys(count: int) -> list[str]:
    rng = random.Random(8)
    return [
        "".join(rng.choices(encoding.alphabet, k=length))
        for encoding in ENCODINGS
        for length in (24, 40, 90) * count
    ]


def test_rule_spans_match_python_reference(spark):
    rng = random.Random(1)
    rows = [(id, "".join(rng.choices(FRAGMENTS, k=200))) for id in range(200)]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "é 0123456789abcdef" * 30_000),
        (201, "a1" * 200_000),
    ]
    actual = [
        (row.doc_id, [tuple(span) for span in row.spans if span.kind != "random"])
        for row in find_secrets(create_documents(spark, rows)).collect()
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        (id, find_reference_spans(text)) for id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_and_ignores_other_long_tokens(spark):
    keys = generate_random_keys(15)
    rows = [
        (id, f"é {token}, then")
        for id, token in enumerate(keys + NON_SECRET_STRINGS * 50)
    ]
    spans_df = (
        find_secrets(create_documents(spark, rows))
        .select("doc_id", inline("spans"))
        .filter("kind = 'random'")
    )
    detected = collect_sorted_rows(spans_df, "doc_id", "start", "end")
    assert set(detected) <= {(id, 2, 2 + len(key)) for id, key in enumerate(keys)}
    assert len(detected) >= 0.98 * len(keys)


def test_random_key_p_values_are_approximately_uniform(spark):
    scored_df = create_dataframe(
        spark, [(key,) for key in generate_random_keys(80)], "token string"
    ).select(score_randomness(col("token")))
    p_values = [row[0].p_value for row in scored_df.collect()]
    for alpha, tolerance in [(0.01, 0.015), (0.1, 0.04), (0.5, 0.06)]:
        assert sum(p <= alpha for p in p_values) / len(p_values) == pytest.approx(
            alpha, abs=tolerance
        )


def test_infers_encoding_from_smallest_matching_alphabet(spark):
    expected = {
        "09af": "hex",
        "09AF": "upper hex",
        "27AZ": "base32",
        "aZ0": "base62",
        "a+": "base64",
        "+_": None,
    }
    tokens_df = create_dataframe(
        spark, [(token,) for token in expected], "token string"
    )
    assert (
        dict(
            collect_sorted_rows(
                tokens_df.select(
                    "token", score_randomness(col("token")).encoding.alias("encoding")
                )
            )
        )
        == expected
    )


def test_rejections_match_benjamini_hochberg(spark):
    rng, fdr = random.Random(3), 0.2
    tokens = [
        "a1" + "".join(rng.choices("0123456789abcdef" + "0" * (id % 6), k=38))
        for id in range(300)
    ]
    docs_df = create_documents(spark, enumerate(tokens))
    p_values = collect_sorted_rows(
        docs_df.select(score_randomness(col("text")).p_value.alias("p"), "doc_id")
    )
    flagged_ids = {
        id
        for (id,) in collect_sorted_rows(
            find_secrets(docs_df, 20, fdr).filter(
                "array_contains(spans.kind, 'random')"
            ),
            "doc_id",
        )
    }

    def get_non_rejected_ids(alpha: float) -> set[int]:
        n_rejected = max(
            rank
            for rank, (p, _) in enumerate(p_values, 1)
            if p <= alpha * rank / len(p_values)
        )
        return {id for _, id in p_values[n_rejected:]}

    assert (
        get_non_rejected_ids(fdr)
        <= flagged_ids
        <= get_non_rejected_ids(fdr / 10 ** (1 / 20))
    )
    assert 30 < len(flagged_ids) < 270


def test_empty_input_returns_no_secrets(spark):
    assert collect_sorted_rows(find_secrets(create_documents(spark, []))) == []


def test_report_hashes_rule_spans(spark, sample):
    texts = dict(
        collect_sorted_rows(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    report = jobs.secret_report(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
