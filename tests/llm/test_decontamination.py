import math
import random
import re

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.bm25 import BlockMaxIndex
from rollbook.llm.corpus import read_table
from rollbook.llm.decontamination import drop_contaminated, find_leaks, split_items
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents,
    sort_nulls_first,
    generate_words,
)
from tests.support import create_dataframe, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = (
    "Which river flows through the old town of Übersee before it reaches the sea?"
)
ANSWER = "The slow and winding Lethe does."


def test_index_search_matches_brute_force_bm25():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 30, 150)
    terms = np.unique(
        (300 ** rng.random(lengths.sum())).astype(int), return_inverse=True
    )[1]
    entries = [entry.tolist() for entry in np.split(terms, np.cumsum(lengths)[:-1])]
    queries = [sorted(set(rng.choice(terms, rng.integers(1, 40)))) for _ in range(80)]
    doc_freqs = [
        sum(term in entry for entry in entries) for term in range(terms.max() + 1)
    ]

    def bm25(query, entry) -> float:
        saturation = 1.2 * (0.25 + 0.75 * len(entry) / lengths.mean())
        return sum(
            math.log((len(entries) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            / (1 + saturation / entry.count(term))
            for term in set(query) & set(entry)
        )

    thresholds = [
        min(bm25(entry[i : i + 6], entry) for i in range(max(len(entry) - 5, 1)))
        for entry in entries
    ]
    scores = {
        (q, e): bm25(query, entry)
        for q, query in enumerate(queries)
        for e, entry in enumerate(entries)
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= thresholds[pair[1]] - 1e-9
    }

    index = BlockMaxIndex(terms, lengths, np.minimum(lengths, 6))
    hits = index.search(
        np.repeat(np.arange(80), list(map(len, queries))), np.concatenate(queries)
    )
    assert index.thresholds == pytest.approx(thresholds)
    assert {
        (query, entry): score for query, entry, score in zip(*hits)
    } == pytest.approx(expected)
    assert 100 < len(hits[0]) == len(expected) < len(scores) / 2


@pytest.mark.parametrize("index_bytes", [5000, 1 << 20])
def test_detects_quotation_at_any_position(spark, index_bytes):
    rng = random.Random(7)
    items = [generate_words(rng, rng.choice([15, 40, 300])) for _ in range(30)]
    rows, expected = [], []
    for doc_id in range(200):
        tokens = generate_words(rng, doc_id)
        item_id = doc_id % len(items)
        if doc_id % 4:
            start = rng.randint(0, len(items[item_id]) - 13)
            tokens += items[item_id][start : start + 13] + generate_words(
                rng, rng.choice([0, 5, 3000])
            )
            expected.append((doc_id, item_id, True))
        rows.append((doc_id, " ".join(tokens)))
    docs_df, items = create_documents(spark, rows), create_dataframe(
        spark, [(i, " ".join(item), None) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    assert (
        collect_sorted_rows(
            find_leaks(docs_df, items, index_bytes=index_bytes),
            "doc_id",
            "item_id",
            "quoted",
        )
        == expected
    )
    assert collect_sorted_rows(
        drop_contaminated(docs_df, items, index_bytes=index_bytes), "doc_id"
    ) == [(doc_id,) for doc_id in range(0, 200, 4)]


def test_scores_question_and_answer_overlap_separately(spark):
    rows = [
        (1, f"Quiz: {QUESTION.upper().replace(' ', ' | ')}\n{ANSWER}"),
        (2, f"{QUESTION} Nobody knows."),
        (3, f"{QUESTION.replace('old', 'new')} {ANSWER.replace('does', 'flows')}"),
        (3, f"{QUESTION.replace('town', 'city')} {ANSWER.replace('does', 'flows')}"),
        (4, ANSWER),
        (5, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (None, "filler " * 500_000 + QUESTION),
    ]
    items_df = create_dataframe(
        spark,
        [(9, QUESTION, ANSWER)] * 2 + [(None, None, None), (8, "?", "")],
        ITEMS_SCHEMA,
    )
    leaks_df = find_leaks(create_documents(spark, [*rows, rows[1]]), items_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap", "quoted"
    ) == [
        (None, 9, 1.0, 0.0, True),
        (1, 9, 1.0, 1.0, True),
        (2, 9, 1.0, 0.0, True),
        (2, 9, 1.0, 0.0, True),
        (3, 9, 13 / 14, 5 / 6, False),
        (3, 9, 13 / 14, 5 / 6, True),
    ]


@pytest.mark.parametrize("items", [[], [(1, QUESTION, ANSWER)]])
def test_preserves_clean_and_edge_case_rows(spark, items):
    items = create_dataframe(spark, items, ITEMS_SCHEMA)
    clean_df = drop_contaminated(create_documents(spark, EDGE_CASE_ROWS), items)
    assert collect_sorted_rows(clean_df) == sort_nulls_first(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in EDGE_CASE_ROWS
    )
    assert find_leaks(create_documents(spark, []), items).isEmpty()


def test_split_items_uses_last_sentence_as_answer(spark):
    benchmark_df = create_dataframe(
        spark,
        [(1, "One. Two? It is 3.5. "), (2, "Only one."), (3, None)],
        "item_id bigint, text string",
    )
    assert collect_sorted_rows(split_items(benchmark_df)) == [
        (1, "One. Two? ", "It is 3.5. "),
        (2, "Only one.", ""),
        (3, None, None),
    ]


def test_sample_leaks_match_full_item_substring_search(spark, sample):
    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        rows = collect_sorted_rows(read_table(spark, sample, table_name))
        return [
            (row_id, " ".join(["", *re.findall(r"\w+", text.lower()), ""]))
            for row_id, text, *_ in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    ]
    assert (
        collect_sorted_rows(jobs.benchmark_leaks(spark, sample), "doc_id", "item_id")
        == expected
        != []
    )
