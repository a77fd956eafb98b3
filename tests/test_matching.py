"""Test fuzzy name matching against existing students. All names are synthetic test data."""

import random
import re
import unicodedata

from rollbook.plans.intake.jobs import match_applicants, match_duplicate_students
from tests.support import collect_sorted_rows


def run_duplicate_matching(spark, exports, existing_names, uploaded_names):
    input_dir = exports(
        student=[(id, name, "Enrolled", 0) for id, name in enumerate(existing_names)],
        intake_rows=[
            {
                "line_id": line_id,
                "load_id": 1,
                "target_table": "student",
                "op": "INSERT",
                "name": name,
            }
            for line_id, name in enumerate(uploaded_names)
        ]
        * 2,
    )
    return collect_sorted_rows(match_duplicate_students(spark, input_dir))


def test_detects_each_difference_type_and_excludes_non_matches(spark, exports):
    existing_names = [
        "Renée Okafor",
        "Tomas Lindqvist",
        "Al Wu",
        "---",
        "Anna Lee",
        "Hans Strauß",
        "김민준",
        "Sofia Ek",
        "李",
    ]
    expected_matches = {
        " RENÉE  OKAFOR": (0, "FORMATTING"),
        "Lindqvist, Tomas": (1, "WORD_ORDER"),
        "Thomas Lindqvist": (1, "TYPO"),
        "Tomas Lindqvsit": (1, "TYPO"),
        "Al Xu": (2, "TYPO"),
        "Ana Lee": (4, "TYPO"),
        "HANS STRAUSS": (5, "FORMATTING"),
        unicodedata.normalize("NFD", "김민준"): (6, "FORMATTING"),
        "김민주": (6, "TYPO"),
        "Ｓoﬁa Ｅk": (7, "FORMATTING"),
    }
    non_matches = ["Renée Okafor", "Tomas Okafor", "Ed Xu", "王", "?", "", None]
    matches = run_duplicate_matching(
        spark, exports, existing_names, [*expected_matches, *non_matches]
    )
    assert {
        name: (student_id, difference)
        for _, name, student_id, _, difference, *_ in matches
    } == expected_matches
    similarity_by_name = {row[1]: row[-1] for row in matches}
    assert [
        similarity_by_name[name] for name in ("HANS STRAUSS", "Ana Lee", "김민주")
    ] == [1, 1 - 1 / 8, 1 - 1 / 3]


def test_applicant_match_priority_is_name_then_alias_then_typo(spark, exports):
    input_dir = exports(
        student=[
            (id, name, "Enrolled", 0)
            for id, name in enumerate(
                ["Mia Berg", "Lena Roth", "lena roth", "Mia Holt"]
            )
        ],
        student_aliases=[
            (1, 0, "Lena Roth"),
            (2, 0, "Mia Holm"),
            (3, 404, "Ute Falk"),
            (4, 1, None),
            (5, 1, "-"),
        ],
        student_applications=list(
            enumerate(["Lena Roth", "Holm, Mia", "Mia Bergh", "Ute Falk", None, "-"])
        )
        * 2,
    )
    assert collect_sorted_rows(
        match_applicants(spark, input_dir),
        "line_id",
        "student_id",
        "is_alias",
        "difference",
        "namesake_count",
    ) == [
        (0, 1, False, "FORMATTING", 3),
        (1, 0, True, "WORD_ORDER", 1),
        (2, 0, False, "TYPO", 1),
        *((line_id, None, None, None, None) for line_id in (3, 4, 5)),
    ]


def words(name: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    )
    return " ".join(re.findall(r"\w+", unaccented.lower()))


def expected_edit_distance(uploaded_name: str, existing_name: str) -> int | None:
    uploaded_norm = words(uploaded_name)
    existing_norm = words(existing_name)
    if uploaded_name == existing_name:
        return None
    if sorted(uploaded_norm.split()) == sorted(existing_norm.split()):
        return 0 if uploaded_norm == existing_norm else 1
    splits = [
        (uploaded_norm[:i], uploaded_norm[i:]) for i in range(len(uploaded_norm) + 1)
    ]
    single_edits = {
        head + char + tail[skip:]
        for head, tail in splits
        for char in ["", *existing_norm]
        for skip in (0, 1)
    }
    single_edits |= {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
    return 2 if existing_norm in single_edits else None


def test_matches_equal_brute_force_pairwise_comparison(spark, exports):
    rng = random.Random(11)

    def generate_name() -> str:
        first, last = (
            "".join(rng.choices("abé", k=rng.randint(3, 4))) for _ in range(2)
        )
        formatter = rng.choice(
            [
                str.title,
                str.title,
                str.upper,
                lambda text: unicodedata.normalize("NFD", text),
            ]
        )
        return formatter(first + rng.choice([" ", " ", ", "]) + last)

    existing_names = [generate_name() for _ in range(150)]
    existing_names += existing_names[:30] + [
        name.lower() + " " for name in existing_names[20:40]
    ]
    rng.shuffle(existing_names)
    uploaded_names = [generate_name() for _ in range(60)] + existing_names[:40]

    expected = []
    for line_id, name in enumerate(uploaded_names):
        candidates = [
            (rank, id)
            for id, existing_name in enumerate(existing_names)
            if (rank := expected_edit_distance(name, existing_name)) is not None
        ]
        if candidates:
            rank, id = min(candidates)
            difference = ["FORMATTING", "WORD_ORDER", "TYPO"][rank]
            similarity = 1 - (difference == "TYPO") / max(
                len(words(name)), len(words(existing_names[id]))
            )
            expected.append(
                (
                    line_id,
                    name,
                    id,
                    existing_names[id],
                    difference,
                    len(candidates),
                    existing_names.count(name),
                    similarity,
                )
            )
    assert {row[4] for row in expected} == {"FORMATTING", "WORD_ORDER", "TYPO"}
    assert (
        run_duplicate_matching(spark, exports, existing_names, uploaded_names)
        == expected
    )
