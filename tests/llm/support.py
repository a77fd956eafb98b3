"""Test corpus helpers and reference implementations of word tokenization and shingling."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

# Covers a null ID, null and blank texts, a duplicate row, a duplicate ID, and non-ASCII whitespace.
EDGE_CASE_ROWS = [
    (None, "nobody signed this text"),
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f"),
    (-4, "said TWICE, word for word"),
    (-4, "said TWICE, word for word"),
    (-5, "one id"),
    (-5, "for two texts"),
    (2**62, "É\N{NO-BREAK SPACE}é 😀\0 漢字"),
]

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "block count document edition fingerprint host length line node pool result row score size spans".split()


def create_documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return (
        create_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    )


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, size: int) -> frozenset[tuple[bytes, ...]]:
    tokens = words(text)
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def generate_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, text: list[str], num_edits: int, vocab_size: int = 5000
) -> list[str]:
    text = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), vocab_size
        )
    return text


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
