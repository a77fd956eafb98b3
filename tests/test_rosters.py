"""Test the course-to-student-to-course aggregation against a directly computed reference sum."""

import random
from collections import defaultdict

import numpy as np

from rollbook.operators import rosters
from tests.support import create_dataframe, collect_sorted_rows


def test_exchange_sums_results_across_blocks_shards_and_vector_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(rosters, "BLOCK_SIZE", 25)
    rng = random.Random(3)
    course_ids = [-(2**63), -7, *range(10), 2**40, 2**63 - 1]
    enrollments = [
        (student, course, rng.randint(1, 300))
        for student in range(30)
        for course in rng.sample(course_ids, 3)
    ]
    enrollments += [(student, 500, 1) for student in range(30, 70)]
    entries = [
        (course, topic, rng.randrange(width), width, rng.randint(-9, 200))
        for topic, width in enumerate([1, rosters.STRIP_WIDTH + 3])
        for course in [*rng.choices(course_ids, k=12), 404]
    ]

    vectors = {
        (course, topic): np.zeros(width, int) for course, topic, _, width, _ in entries
    }
    for course, topic, index, _, value in entries:
        vectors[course, topic][index] += value
    student_loads = defaultdict(int)
    for student, course, weight in enrollments:
        for topic in (0, 1):
            student_loads[student, topic] += weight * vectors.get((course, topic), 0)
    expected = []
    for id, (course, topic, _, width, _) in enumerate(entries):
        course_totals = sum(
            (
                student_loads[student, topic]
                for student, enrolled_course, _ in enrollments
                if enrolled_course == course
            ),
            np.zeros(width),
        )
        expected.append((id, vectors[course, topic].tolist(), course_totals.tolist()))

    def sum_student_loads_by_course(block, values):
        loads = np.bincount(block.student, block.weight * values[block.course]).astype(
            int
        )
        return np.add.reduceat(loads[block.student], block.starts)

    course_lists_df = rosters.build_course_lists(
        create_dataframe(
            spark, enrollments, "student_id bigint, course_id bigint, weight int"
        )
    )
    schema = "id int, course_id bigint, topic int, place int, width int, value bigint"
    entries_df = create_dataframe(
        spark, [(id, *entry) for id, entry in enumerate(entries)], schema
    )
    with rosters.packed_rosters(course_lists_df) as packed:
        assert packed.count == 6
        assert (
            collect_sorted_rows(
                packed.exchange(entries_df, sum_student_loads_by_course),
                "id",
                "vector",
                "answers",
            )
            == expected
        )
