import random
from collections import Counter
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col

from rollbook.llm.fingerprints import (
    CHARACTER_PATTERN,
    OrderMinHash,
    fingerprint_documents,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    generate_words,
)
from tests.support import create_dataframe, collect_sorted_rows


def compute_similarities(spark, hasher: OrderMinHash, pairs) -> list[float]:
    pairs_df = create_dataframe(
        spark,
        [(index, *pair) for index, pair in enumerate(pairs)],
        "place int, one string, other string",
    )
    similarity = hasher.likeness(
        hasher.fingerprint(col("one")), hasher.fingerprint(col("other"))
    )
    return [
        value
        for _, value in collect_sorted_rows(
            pairs_df.select("place", similarity.alias("likeness"))
        )
    ]


def compute_collision_probability(
    left_tokens: list[str], right_tokens: list[str]
) -> float:
    """Return the fraction of all pairs of occurrence-indexed 2-mers that appear in the same order in both texts."""

    def index_kmers(tokens: list[str]) -> dict:
        occurrences, positions = Counter(), {}
        for position in range(len(tokens)):
            kmer = tuple(tokens[position : position + 2])
            positions[kmer, occurrences[kmer]] = position
            occurrences[kmer] += 1
        return positions

    left = index_kmers(left_tokens)
    right = index_kmers(right_tokens)
    concordant_pairs = sum(
        (left[x] < left[y]) == (right[x] < right[y])
        for x, y in combinations(left.keys() & right.keys(), 2)
    )
    return concordant_pairs / comb(len(left | right), 2)


def test_similarity_approximates_collision_probability(spark):
    rng, pairs = random.Random(6), []
    for length in (12, 60, 400):
        text = generate_words(rng, length)
        pairs += [
            (text, apply_random_edits(rng, text, length * edit_pct // 100))
            for edit_pct in (0, 10, 30, 100)
        ]
        pairs += [
            (text, text[length // 2 :] + text[: length // 2]),
            (text, text * 2),
            (text, ["other"] * length),
        ]
    pairs.append((["a", "b"] * 50, ["a", "b"] * 100))
    similarities = compute_similarities(
        spark, OrderMinHash(slots=256), [tuple(map(" ".join, pair)) for pair in pairs]
    )
    assert similarities == pytest.approx(
        [compute_collision_probability(*pair) for pair in pairs], abs=0.1
    )


def test_change_at_end_of_long_text_lowers_similarity(spark):
    text = " ".join(generate_words(random.Random(1), 150_000))
    (similarity,) = compute_similarities(
        spark, OrderMinHash(), [(text, text + " again" * 50_000)]
    )
    assert 0.35 < similarity < 0.75


def test_texts_without_spaces_use_character_level_similarity(spark):
    han_text = "".join(map(chr, range(0x4E00, 0x4E80)))
    assert (
        0.7
        < compute_similarities(
            spark, OrderMinHash(), [(han_text, han_text[:60] + han_text[63:])]
        )[0]
        < 1
    )
    dna = "".join(random.Random(2).choices("ACGT", k=500))
    assert (
        0.5
        < compute_similarities(
            spark,
            OrderMinHash(k=8, unit=CHARACTER_PATTERN),
            [(dna, dna[:200] + dna[210:])],
        )[0]
        < 1
    )


def test_fingerprints_match_iff_texts_match(spark):
    docs_df = create_documents(spark, EDGE_CASE_ROWS)
    fingerprinted_df = fingerprint_documents(docs_df)
    pairs = {
        ((text or "").strip(), fingerprint)
        for text, fingerprint in collect_sorted_rows(
            fingerprinted_df, "text", "fingerprint"
        )
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert {len(fingerprint) for _, fingerprint in pairs} == {64 * 8}
    assert (fingerprinted_df.columns, fingerprinted_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_ROWS),
    )
    assert fingerprint_documents(create_documents(spark, [])).isEmpty()


def test_plan_has_no_shuffle_or_python_udf(spark, small_sample, capsys):
    fingerprint_documents(
        spark.read.parquet(f"{small_sample}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
