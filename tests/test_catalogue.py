"""Test prerequisite chain resolution against a pure-Python reference traversal."""

import random

from pyspark.sql.functions import col, lit, nullif

from rollbook.operators import graphs
from rollbook.plans.catalogue import demand, prerequisites
from rollbook.sources import scratch
from tests.support import create_dataframe, collect_sorted_rows, list_scratch_tables

REQUEST_SCHEMA = "change_id bigint, student_id bigint, course_id bigint"
PASS = "student_id bigint, course_id bigint"


def walk_prerequisite_chain(
    prereq_by_course: dict, passed_courses: set, course_id: int
) -> tuple[int, int | None]:
    missing = [prereq_by_course[course_id]]
    while missing[-1] in prereq_by_course:
        prereq_id = prereq_by_course[missing[-1]]
        if prereq_id is None or prereq_id in passed_courses:
            return len(missing), missing[-1]
        if prereq_id in missing:
            break
        missing.append(prereq_id)
    return len(missing), None


def test_remaining_prerequisites_match_reference_on_acyclic_dangling_and_cyclic_chains(
    spark,
):
    rng = random.Random(3)
    prereq_by_course = {0: None, 1: 404, 2: 2, 3: 4, 4: 3, 5: 8, 8: 6, 6: 9, 9: 7, 7: 5}
    prereq_by_course |= {id: id - rng.choice([9, 10, 10, 10]) for id in range(10, 90)}
    passed_by_student = {
        student: set(rng.sample([*prereq_by_course, 404], 2 * student))
        for student in range(25)
    }
    blocked_pairs = [
        (student, id)
        for student in passed_by_student
        for id in prereq_by_course
        if prereq_by_course[id] not in {None, *passed_by_student[student]}
    ]
    requests = [
        (change_id, *request)
        for change_id, request in enumerate([*blocked_pairs, (None, 89)])
    ]
    remaining_df = prerequisites.count_remaining_prerequisites(
        create_dataframe(spark, requests, REQUEST_SCHEMA),
        create_dataframe(
            spark, prereq_by_course.items(), "id bigint, prerequisite_course_id bigint"
        ),
        create_dataframe(
            spark,
            [
                (student, id)
                for student in passed_by_student
                for id in passed_by_student[student]
            ],
            PASS,
        ),
    )
    assert collect_sorted_rows(remaining_df) == [
        (
            change_id,
            *walk_prerequisite_chain(
                prereq_by_course, passed_by_student.get(student, ()), id
            ),
        )
        for change_id, student, id in requests
    ]


def test_long_chain_does_not_materialize_transitive_closure(spark, monkeypatch):
    chain_length = 50_000
    row_counts = []
    materialize = scratch.materialize

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (scratch, graphs, prerequisites):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    course_df = spark.range(chain_length).withColumn(
        "prerequisite_course_id", nullif(col("id") - 1, lit(-1))
    )
    requests_df = create_dataframe(
        spark, [(1, 1, chain_length - 1), (2, 2, chain_length - 1)], REQUEST_SCHEMA
    )
    passed_df = create_dataframe(spark, [(2, 9)], PASS)
    with scratch.scratch_scope(spark):
        assert collect_sorted_rows(
            prerequisites.count_remaining_prerequisites(
                requests_df, course_df, passed_df
            )
        ) == [(1, chain_length - 1, 0), (2, chain_length - 11, 10)]
        assert len(list_scratch_tables(spark)) <= 5
    assert (
        max(row_counts) <= chain_length
        and sum(row_counts) <= 3 * chain_length * chain_length.bit_length()
    )


def test_co_enrollment_ignores_duplicate_registrations_and_null_keys(spark):
    registrations = [
        (student, id) for student in (1, 2, None) for id in (-7, 8, None)
    ] * 2 + [(3, 8), (1, 9), (1, 9)]
    assert collect_sorted_rows(
        demand.course_pairs(create_dataframe(spark, registrations, PASS), 2)
    ) == [(-7, 8, 2, 2 / 3)]
    assert (
        collect_sorted_rows(
            demand.course_pairs(
                create_dataframe(spark, [(1, None), (None, 1)], PASS), 1
            )
        )
        == []
    )
