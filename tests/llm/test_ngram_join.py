import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.corpus import read_table
from rollbook.llm.count_tree import CountTree, count_vectors
from rollbook.llm.ngram_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from rollbook.llm.shingles import JaccardThreshold
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents,
    apply_random_edits,
    sort_nulls_first,
    generate_words,
    get_shingles,
)
from tests.support import collect_sorted_rows


def generate_corpus() -> list[tuple[int, str]]:
    """Generate loose clusters, a large near-duplicate cluster, a chain of cumulative edits, and short texts."""
    rng, texts = random.Random(2), []
    for length in (12, 40, 40, 150):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(15)
        ]
    cluster_base = generate_words(rng, 300)
    texts += [
        apply_random_edits(rng, cluster_base, rng.choice([1, 1, 1, 6]))
        for _ in range(60)
    ]
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 4))
    texts += [generate_words(rng, rng.randint(1, 4), 3) for _ in range(20)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


def all_links(rows, shingle_size: int, limit: str) -> dict[tuple[int, int], float]:
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and Fraction(len(a & b), len(a | b)) >= Fraction(limit)
    }


def groups(rows, shingle_size: int, limit: str) -> list[tuple]:
    components = [{index} for index in range(len(rows))]
    for i, j in all_links(rows, shingle_size, limit):
        merged = components[i] | components[j]
        for index in merged:
            components[index] = merged
    group_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return sort_nulls_first(
        (id, len(get_shingles(text, shingle_size)), group_id)
        for (id, text), group_id in zip(rows, group_ids)
    )


def test_count_tree_returns_exactly_the_candidates_passing_overlap_bound():
    rng = np.random.default_rng(0)
    threshold = JaccardThreshold(0.4)
    sizes = rng.integers(1, 120, 700)
    points = count_vectors(rng.integers(0, 2**62, sizes.sum()), sizes)
    candidates = CountTree(points, sizes).candidates(points, sizes, threshold)
    pairs = {
        (query, neighbor) for query, neighbors in candidates for neighbor in neighbors
    }
    passes_bound = threshold.reached(
        np.minimum(points[:, None], points).sum(axis=2), sizes[:, None], sizes
    )
    assert pairs == set(zip(*np.nonzero(passes_bound))) and 700 < len(pairs) < 700 * 100


@pytest.mark.parametrize(
    ("size", "limit", "tile_weight"),
    [(3, "0.9", 500_000), (3, "0.9", 4000), (5, "0.8", 1200)],
)
def test_groups_match_brute_force(spark, size, limit, tile_weight):
    rows = generate_corpus()
    long_doc = generate_words(random.Random(0), 60_000)
    rows += [
        *EDGE_CASE_ROWS,
        (None, rows[5][1]),
        (900, " ".join(long_doc)),
        (901, " ".join(long_doc[50:]).upper()),
    ]
    groups_df = near_duplicate_groups(
        create_documents(spark, rows), size, float(limit), tile_weight
    )
    assert collect_sorted_rows(groups_df) == groups(rows, size, limit)


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix: str, length: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(length))

    rows = [
        (1, build_text("a", 9)),
        (2, build_text("a", 10)),
        (3, build_text("b", 8)),
        (4, build_text("b", 9)),
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents(spark, rows), 1, 0.9)
    ) == [(1, 9, 1), (2, 10, 1), (3, 8, 3), (4, 9, 4)]


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    rows = generate_corpus()
    pairs_df, members_df = find_similar_pairs(
        create_documents(spark, rows), 3, 0.9, tile_weight=4000
    )
    expected = all_links(rows, 3, "0.9")
    shingle_sets = [get_shingles(text, 3) for _, text in rows]
    canonical_ids = [shingle_sets.index(shingles) for shingles in shingle_sets]
    canonical_pairs = [
        (*pair, similarity)
        for pair, similarity in expected.items()
        if all(canonical_ids[id] == id for id in pair)
    ]
    assert collect_sorted_rows(pairs_df) == canonical_pairs
    assert collect_sorted_rows(members_df) == [
        (id, canonical_ids[id], sum(id in pair for pair in expected)) for id, _ in rows
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(4), 200))
    rows = [(3, text), (1, f"{text} more"), (2, text), *EDGE_CASE_ROWS]
    deduplicated_df = drop_near_duplicates(create_documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == sort_nulls_first(
        (*row, *["extra"] * len(CONFLICTING_COLUMNS))
        for row in {rows[1], *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_rows(near_duplicate_groups(create_documents(spark, []))) == []


def test_job_matches_brute_force_on_sample(spark, small_sample):
    rows = collect_sorted_rows(
        read_table(spark, small_sample, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        jobs.near_duplicate_components(spark, small_sample)
    ) == groups(rows, 3, "0.9")
