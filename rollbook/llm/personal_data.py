"""Detect personal data (PII): email addresses, IP addresses, card numbers and phone numbers.

Regex rules match well-formed values. A conditional random field (CRF) over word shapes detects what the rules miss:
national phone formats, obfuscated email addresses, IPv6, and card numbers that are mistyped or adjoin another number.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm import crf
from rollbook.llm.arrays import segment_ids, run_offsets
from rollbook.llm.tasks import repartition_if_small, make_text_udf
from rollbook.llm.word_shapes import N_FEATURES, shape_tokens


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """A regex ``pattern``, a validator (``passes``), and a cheap prefilter regex (``clue``) found in every match."""

    pattern: re.Pattern
    passes: Callable[[str], bool]
    clue: str


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    # The domain is optional so that a long word is consumed once instead of being rescanned from each character.
    "email": Rule(
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
        "@",
    ),
    "ip": Rule(
        re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"),
        lambda match: "." in match
        and all(float(octet) <= 255 for octet in match.split(".")),
        r"\.[0-9]",
    ),
    "card": Rule(re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number, "[0-9]"),
    "phone": Rule(
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
        r"\+[0-9]",
    ),
}
KINDS = list(RULES)

# The tagger only sees a few tokens at a time, so each predicted span must also match a minimal pattern for its kind.
_REQUIRED_PATTERNS = {
    "email": re.compile(r"(?i)(@|\bat\b).*(\w\.\w|\bdot\b)"),
    "ip": re.compile(r"([.:]\w*){3}"),
    "card": re.compile(r"([0-9]\W*){13}"),
    "phone": re.compile(r"([0-9]\W*){7}"),
}

# BIO tagging: the "outside" label, followed by a "begin" and an "inside" label for each kind.
_N_LABELS = 1 + 2 * len(KINDS)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


def train_tagger(examples: DataFrame, max_examples: int = 20_000) -> crf.LinearChainCRF:
    """Train the tagger on short labelled examples with ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    The examples are collected to the driver, so more than ``max_examples`` rows raises ``ValueError``. Null texts are
    treated as empty and null spans are ignored. Row order does not affect the result. A tagger trained on an empty
    DataFrame predicts no spans.
    """
    rows = (
        examples.select("text", "spans").limit(max_examples + 1).toArrow().to_pylist()
    )
    if len(rows) > max_examples:
        raise ValueError(f"The labelled table has over {max_examples} rows.")
    rows = sorted(rows, key=repr) or [{"text": "", "spans": []}]
    shapes = shape_tokens(pa.array([row["text"] for row in rows], pa.string()))
    offsets = shapes.tokens.bounds
    text_ids = segment_ids(np.diff(shapes.tokens.bounds))
    starts, ends = (
        shapes.code_points(positions, text_ids)
        for positions in (shapes.tokens.starts, shapes.tokens.ends)
    )
    labels = np.full(len(starts), crf.OUTSIDE_LABEL)
    for row, start, stop in zip(rows, offsets, offsets[1:]):
        for span in row["spans"] or []:
            if span and None not in span.values():
                span_tokens = start + np.flatnonzero(
                    (ends[start:stop] > span["start"])
                    & (starts[start:stop] < span["end"])
                )
                labels[span_tokens] = 2 * KINDS.index(span["kind"]) + 2
                labels[span_tokens[:1]] -= 1
    return crf.fit(
        shapes.features()[shapes.window_of],
        labels,
        np.diff(offsets),
        N_FEATURES,
        _N_LABELS,
    )


def find_personal_data(docs: DataFrame, tagger: crf.LinearChainCRF) -> DataFrame:
    """Add a ``spans`` column with ``kind``, ``start`` and ``end`` (code points, end exclusive), and ``by_rule``.

    Spans are sorted by kind in ``RULES`` order, then by start. All rule matches are kept, along with any predicted span
    not contained in a rule match of the same kind. Null and empty texts have no spans. Each row's result depends only
    on its own text.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _find_all_spans(texts, broadcast_tagger.value),
        _SPANS_SCHEMA,
    )
    return repartition_if_small(docs).withColumn("spans", spans_udf("text"))


def predict_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for spans on each full text's Viterbi path that match their required pattern."""
    shapes = shape_tokens(texts)
    emissions = tagger.emissions(shapes.features())
    candidates = np.flatnonzero(~tagger.surely_outside(emissions)[shapes.window_of])
    text_ids = np.searchsorted(shapes.tokens.bounds, candidates, "right") - 1
    run_ids = candidates - np.arange(len(candidates)) + text_ids
    labels = tagger.viterbi(
        emissions[shapes.window_of[candidates]], np.diff(run_offsets(run_ids))
    )

    kinds = (labels.astype(np.int64) - 1) // 2
    bounds = run_offsets(
        (run_ids + np.cumsum(labels % 2, dtype=np.int64)) * _N_LABELS + kinds
    )
    is_span = kinds[bounds[:-1]] >= 0
    first_idx = bounds[:-1][is_span]
    last_idx = bounds[1:][is_span] - 1
    text_ends = shapes.text_starts[text_ids[last_idx] + 1] - 1
    offsets = [
        shapes.tokens.starts[candidates[first_idx]],
        np.minimum(shapes.tokens.ends[candidates[last_idx]], text_ends),
    ]
    starts, ends = shapes.code_points(np.stack(offsets), text_ids[first_idx]).tolist()
    for text_idx, kind, start, end, *byte_range in zip(
        text_ids[first_idx], kinds[first_idx], starts, ends, *offsets
    ):
        span_text = (
            shapes.tokens.data[slice(*byte_range)].tobytes().decode(errors="replace")
        )
        if _REQUIRED_PATTERNS[KINDS[kind]].search(span_text):
            yield text_idx, Span(KINDS[kind], start, end)


def _find_rule_spans(texts: pa.Array) -> Iterator[tuple[int, Span]]:
    for kind, rule in RULES.items():
        for text_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.clue)
        ).to_pylist():
            for match in rule.pattern.finditer(texts[text_idx].as_py()):
                if rule.passes(match[0]):
                    yield text_idx, Span(kind, *match.span())


def _find_all_spans(
    texts: pa.Array, tagger: crf.LinearChainCRF
) -> list[list[tuple[str, int, int, bool]]]:
    sources = {True: _find_rule_spans(texts), False: predict_spans(texts, tagger)}
    sorted_spans = sorted(
        (text_idx, KINDS.index(span.kind), span.start, not by_rule, span)
        for by_rule, spans in sources.items()
        for text_idx, span in spans
    )
    spans_by_text: list[list[tuple[str, int, int, bool]]] = [
        [] for _ in range(len(texts))
    ]
    last_rule_end: dict[tuple[int, int], int] = {}
    for text_idx, kind, _, is_predicted, span in sorted_spans:
        if not is_predicted:
            last_rule_end[text_idx, kind] = span.end
        if not is_predicted or span.end > last_rule_end.get((text_idx, kind), 0):
            spans_by_text[text_idx].append((*span, not is_predicted))
    return spans_by_text
