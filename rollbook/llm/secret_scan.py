"""Detect credentials using known patterns and randomness tests on long tokens. Runs entirely in the JVM.

A generated key is sampled uniformly from its encoding's alphabet, while names, paths and placeholders are not. Each
candidate is tested against that null hypothesis and discarded only if the Benjamini-Hochberg procedure rejects it. The
expected fraction of real keys among discarded tokens is therefore at most the false discovery rate. The tests have far
more power on long tokens, so the procedure is stratified by encoding and power-of-two length bucket.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    cbrt,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    desc,
    exp,
    factorial,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    lit,
    ln,
    log10,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm.columns import let, prefix_sums, text_or_empty
from rollbook.llm.tasks import repartition_if_small
from rollbook.sources.scratch import materialize

# Patterns reported regardless of randomness: credential assignments, cloud access keys and long hex strings.
RULES = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
MIN_ASSIGNED_LENGTH = 12

RANDOM_KIND = "random"


@dataclass(frozen=True)
class Encoding:
    """A named alphabet, defined by its character classes."""

    name: str
    classes: tuple[str, ...]

    @property
    def alphabet(self) -> str:
        return "".join(self.classes)


# Ordered by increasing alphabet size. A token is assigned the first encoding that contains all its characters.
ENCODINGS = (
    Encoding("hex", (string.digits, "abcdef")),
    Encoding("upper hex", (string.digits, "ABCDEF")),
    Encoding("base32", ("234567", string.ascii_uppercase)),
    Encoding("base36", (string.digits, string.ascii_lowercase)),
    Encoding("upper base36", (string.digits, string.ascii_uppercase)),
    Encoding("base62", (string.digits, string.ascii_uppercase, string.ascii_lowercase)),
    Encoding(
        "base64", ("+/" + string.digits, string.ascii_uppercase, string.ascii_lowercase)
    ),
    Encoding(
        "base64url",
        ("-_" + string.digits, string.ascii_uppercase, string.ascii_lowercase),
    ),
)

# Exclude plain words and numbers: a candidate needs a digit and a letter, or a lowercase-to-uppercase transition.
_MIXED_TOKEN_PATTERN = r"^(?=.*[0-9]).*[A-Za-z]|[a-z][A-Z]"

# P-values are rounded up into this many bins per power of ten, so Benjamini-Hochberg only needs their histogram.
_BINS_PER_DECADE = 20
_MIN_P_VALUE = 1e-20


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with ``kind``, ``start`` and ``end`` (code points, end exclusive).

    ``kind`` is a key of ``RULES``, or "random" for a token of at least ``min_length`` characters that passes the
    randomness tests. Spans may overlap, so a rule match without a random span is probably a placeholder. Spans are
    sorted by start, then by kind in the order above. Null and empty texts have no spans. Each distinct token counts
    once towards the false discovery rate, regardless of how many rows contain it.
    """
    if min_length < 2 or not 0 < false_discovery_rate < 1:
        raise ValueError(
            "The scan needs a length of at least 2 and a false discovery rate between 0 and 1."
        )
    text = col("text")
    scanned = materialize(
        repartition_if_small(
            docs.select("doc_id", text_or_empty().alias("text"))
        ).select(
            "doc_id",
            _find_rule_spans(text).alias("ruled"),
            _candidates(text, min_length).alias("candidates"),
        )
    )
    thresholds = _rejection_thresholds(
        scanned.select(inline("candidates")), false_discovery_rate
    )

    def is_random(token: Column) -> Column:
        return ~(
            token.evidence >= try_element_at(thresholds, token.stratum)
        ).eqNullSafe(True)

    random_spans = transform(
        F.filter("candidates", is_random), lambda token: _span(len(RULES), token)
    )
    kinds = lit([*RULES, RANDOM_KIND])
    spans = transform(
        sort_array(concat("ruled", random_spans)),
        lambda span: struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return scanned.select("doc_id", spans.alias("spans"))


def score_randomness(token: Column) -> Column:
    """Return a token's ``encoding`` and its ``p_value`` under uniform sampling, or null if no encoding matches.

    Combines four tests using Fisher's method: chi-squared on symbol frequencies, chi-squared on character classes, a
    runs test around the alphabet midpoint, and lag-1 serial correlation.
    """
    encodings = array(
        *(
            struct(
                lit(encoding.name).alias("label"),
                lit(encoding.alphabet).alias("alphabet"),
                lit(list(encoding.classes)).alias("classes"),
            )
            for encoding in ENCODINGS
        )
    )

    def score_token(encoding: Column) -> Column:
        alphabet_size = F.length(encoding.alphabet)

        def run_tests(symbols: Column) -> Column:
            return _fisher_combined_p_value(
                _symbol_test(symbols, alphabet_size),
                _class_test(token, encoding.classes, alphabet_size),
                _runs_test(symbols, alphabet_size),
                _serial_test(symbols, alphabet_size),
            )

        p_value = let(
            transform(
                split(token, ""), lambda char: instr(encoding.alphabet, char) - 1
            ),
            run_tests,
        )
        return when(
            encoding.isNotNull(),
            struct(encoding.label.alias("encoding"), p_value.alias("p_value")),
        )

    return let(
        get(
            F.filter(encodings, lambda encoding: btrim(token, encoding.alphabet) == ""),
            0,
        ),
        score_token,
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``token``, ``start`` and ``end`` of each leftmost match, computed from match and gap lengths."""

    def add_offsets(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(tokens))
        ends = prefix_sums(
            zip_with(gaps, tokens, lambda gap, token: F.length(gap) + F.length(token))
        )
        return zip_with(
            tokens,
            when(size(tokens) > 0, ends).otherwise(array()),
            lambda token, end: struct(
                token.alias("token"),
                (end - F.length(token)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _span(rank: int, match: Column) -> Column:
    return struct(
        match.start.alias("start"), lit(rank).alias("rank"), match.end.alias("end")
    )


def _find_rule_spans(text: Column) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match.token, RULES["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def find_spans(rank: int, kind: str) -> Column:
        matches = _find_matches(text, RULES[kind])
        matches = F.filter(matches, meets_min_length) if kind == "assign" else matches
        return transform(matches, lambda match: _span(rank, match))

    return concat(*(find_spans(rank, kind) for rank, kind in enumerate(RULES)))


def _candidates(text: Column, min_length: int) -> Column:
    """Return each candidate's offsets, ``digest``, ``stratum`` and ``evidence`` (binned -log10 of its p-value)."""

    def build_candidate(match: Column, score: Column) -> Column:
        evidence = floor(
            -log10(greatest(score.p_value, lit(_MIN_P_VALUE))) * _BINS_PER_DECADE
        )
        candidate = struct(
            match.start.alias("start"),
            match.end.alias("end"),
            xxhash64(match.token).alias("digest"),
            concat_ws(
                "/", score.encoding, floor(log2(F.length(match.token) + 0.5))
            ).alias("stratum"),
            evidence.alias("evidence"),
        )
        return when(score.isNotNull(), candidate)

    tokens = F.filter(
        _find_matches(text, rf"[A-Za-z0-9+/_-]{{{min_length},}}"),
        lambda match: match.token.rlike(_MIXED_TOKEN_PATTERN),
    )
    scored = transform(
        tokens,
        lambda match: let(
            score_randomness(match.token), lambda score: build_candidate(match, score)
        ),
    )
    return F.filter(scored, lambda candidate: candidate.isNotNull())


def _rejection_thresholds(candidates: DataFrame, false_discovery_rate: float) -> Column:
    """Map each stratum to the minimum evidence that Benjamini-Hochberg rejects. Collects fewer than 256 strata."""
    window = Window.partitionBy("stratum")
    rank_fraction = F.sum("tokens").over(window.orderBy(desc("evidence"))) / F.sum(
        "tokens"
    ).over(window)
    thresholds = (
        candidates.groupBy("stratum", "evidence")
        .agg(count_distinct("digest").alias("tokens"))
        .withColumn(
            "rejected",
            F.pow(10, -col("evidence") / _BINS_PER_DECADE)
            <= false_discovery_rate * rank_fraction,
        )
        .filter("rejected")
        .groupBy("stratum")
        .agg(F.min("evidence"))
        .collect()
    )
    return create_map(*(lit(value) for row in thresholds for value in row)).cast(
        "map<string, bigint>"
    )


def _symbol_test(symbols: Column, alphabet_size: Column) -> Column:
    length = size(symbols)
    counts = transform(
        array_distinct(symbols),
        lambda symbol: length - size(array_remove(symbols, symbol)),
    )
    sum_of_squares = _sum_terms(counts, lambda count: F.pow(count, 2))
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_test(token: Column, classes: Column, alphabet_size: Column) -> Column:
    def chi_squared_term(chars: Column) -> Column:
        expected = F.length(token) / alphabet_size * F.length(chars)
        return (
            F.pow(regexp_count(token, concat(lit("["), chars, lit("]"))) - expected, 2)
            / expected
        )

    return _chi_squared_tail(_sum_terms(classes, chi_squared_term), size(classes) - 1)


def _runs_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the runs test p-value. Adjacent random symbols cross the alphabet midpoint with probability 1/2."""
    midpoint = (alphabet_size - 1) / 2
    return _neighbour_test(
        symbols, lambda prev, curr: signum(prev - midpoint) * signum(curr - midpoint)
    )


def _serial_test(symbols: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _neighbour_test(
        symbols, lambda prev, curr: (prev - mean) * (curr - mean) / variance
    )


def _neighbour_test(
    symbols: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Return the two-sided p-value of a sum over adjacent pairs, assuming uncorrelated terms (mean 0, variance 1)."""
    n_pairs = size(symbols) - 1
    statistic = _sum_terms(
        sequence(lit(1), n_pairs), lambda i: term(get(symbols, i - 1), get(symbols, i))
    )
    return when(
        n_pairs > 0, 2 * _normal_tail(F.abs(statistic) / sqrt(n_pairs))
    ).otherwise(1.0)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail with the logistic formula of Bowling et al. (2009); error is below 0.00015."""
    return let(z_score, lambda z: 1 / (1 + exp(1.5976 * z + 0.07056 * z * z * z)))


def _fisher_combined_p_value(*p_values: Column) -> Column:
    def tail_probability(neg_log_sum: Column) -> Column:
        terms = (
            F.pow(neg_log_sum, power) / factorial(lit(power))
            for power in range(len(p_values))
        )
        return least(exp(-neg_log_sum) * reduce(add, terms), lit(1.0))

    return let(
        reduce(add, (-ln(greatest(p, lit(_MIN_P_VALUE**2))) for p in p_values)),
        tail_probability,
    )


def _sum_terms(items: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(items, lit(0.0), lambda acc, item: acc + term(item))
