import random
from fractions import Fraction

import pytest

from rollbook.llm import jobs, line_dedup
from rollbook.llm.corpus import read_table
from rollbook.llm.line_dedup import remove_repeated_lines
from rollbook.llm.line_search import LineSearch
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents,
    apply_random_edits,
    generate_words,
    words,
)
from tests.support import collect_sorted_rows


def deduplicate_brute_force(rows, limit: str) -> list[tuple]:
    numerator, denominator = Fraction(limit).as_integer_ratio()
    seen, result = set(), []
    for id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(map(frozenset, map(words, lines))):
            if line and any(
                denominator * len(line & other) >= numerator * len(line | other)
                for other in seen
            ):
                removed.append(index)
            seen.add(line)
        result.append(
            (
                id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
                removed,
            )
        )
    return result


@pytest.fixture
def searches(monkeypatch) -> list[LineSearch]:
    """Record the LineSearch instances created during a test."""
    instances = []

    def create_search(*args) -> LineSearch:
        instances.append(LineSearch(*args))
        return instances[-1]

    monkeypatch.setattr(line_dedup, "LineSearch", create_search)
    return instances


@pytest.mark.parametrize(
    ("limit", "crowded_above"), [("0.8", 10_000), ("0.8", 12), ("0.5", 1)]
)
def test_removed_lines_match_brute_force(spark, limit, crowded_above):
    rng = random.Random(crowded_above)
    originals = [
        generate_words(rng, length, vocab_size)
        for length in (1, 4, 5, 9, 20, 60, 900)
        for vocab_size in (15, 300, 100_000)
    ]

    def generate_line() -> str:
        original = rng.choice(originals)
        return " ".join(
            apply_random_edits(
                rng, original, rng.randint(0, 1 + len(original) // 3), 100_000
            )
        )

    rows = [
        (
            rng.getrandbits(40) - 2**39,
            "\n".join(generate_line() for _ in range(rng.randint(1, 9))),
        )
        for _ in range(120)
    ]
    deduplicated_df = remove_repeated_lines(
        create_documents(spark, rows), float(limit), crowded_above
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_lines"
    ) == deduplicate_brute_force(rows, limit)


def test_large_near_duplicate_clusters_need_few_verifications_per_line(spark, searches):
    rng = random.Random(3)
    originals = [generate_words(rng, length, 10**6) for length in (9, 25, 80)]
    rows = [
        (
            id,
            "\n".join(
                " ".join(apply_random_edits(rng, line, rng.randint(1, 5), 10**9))
                for line in originals
            ),
        )
        for id in range(700)
    ]
    deduplicated_df = remove_repeated_lines(
        create_documents(spark, rows), crowded_above=50
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_lines"
    ) == deduplicate_brute_force(rows, "0.8")
    assert searches[0].n_verified < 2 * len(rows) * len(originals)


def test_finds_rare_matches_among_templated_lines(spark, searches):
    template = "this entry was posted in news by"
    texts = {id: f"{template} user{id}" for id in range(30_000)}
    # Two filled templates have Jaccard similarity 7/9 and do not match. The bare template matches each at 7/8.
    texts[29_990] = template
    deduplicated_df = remove_repeated_lines(create_documents(spark, texts.items()))
    assert collect_sorted_rows(deduplicated_df.filter("text = ''"), "doc_id") == [
        (id,) for id in range(29_990, 30_000)
    ]
    assert searches[0].n_verified == 10


def test_finds_single_match_at_any_position_in_posting_list(spark):
    rng = random.Random(4)
    lines = [rng.sample(range(28), 14) for _ in range(2500)]
    lines += [line[1:] for line in lines[::10]]
    rows = [
        (id, " ".join(f"w{word}" for word in line)) for id, line in enumerate(lines)
    ]
    deduplicated_df = remove_repeated_lines(
        create_documents(spark, rows), crowded_above=1
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_lines"
    ) == deduplicate_brute_force(rows, "0.8")


def test_handles_edge_case_rows(spark):
    cases = [
        ((None, "a b c d e\nlast of all"), "last of all", 2, [0]),
        ((1, None), None, 0, []),
        ((2, ""), "", 1, []),
        ((3, "a b c d\n\n \nD C  B A A\r\n"), "a b c d\n\n \n", 5, [3]),
        ((4, "twice\na b c"), "twice\na b c", 2, []),
        ((4, "twice\na b c"), "twice\na b c", 2, []),
        ((5, "first\ntwice"), "first", 2, [1]),
        ((5, "twice\nsecond"), "second", 2, [0]),
        ((6, "\n".join(["again"] * 50_000)), "again", 50_000, list(range(1, 50_000))),
    ]
    deduplicated_df = remove_repeated_lines(
        create_documents(spark, [row for row, *_ in cases])
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (row[0], text, *["extra"] * len(CONFLICTING_COLUMNS), *line_stats)
        for row, text, *line_stats in cases
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(remove_repeated_lines(create_documents(spark, []))) == []


def test_job_matches_brute_force_on_sample(spark, small_sample):
    rows = collect_sorted_rows(
        read_table(spark, small_sample, "documents"), "doc_id", "text"
    )
    deduplicated_df = jobs.deduplicated_lines(spark, small_sample)
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "removed_lines"
    ) == deduplicate_brute_force(rows, "0.8")
