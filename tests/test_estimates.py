"""Test sketch error bounds on edge-case rows and on groups too large for a sketch to represent exactly."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rollbook.plans.estimates import jobs, sketches
from tests.support import run_duckdb_query, collect_sorted_rows


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_students_per_course(spark, folder):
    exact = run_duckdb_query(
        folder,
        """SELECT course_id, count(*), count(DISTINCT student_id) FROM registration
        WHERE course_id IS NOT NULL GROUP BY 1""",
    )
    assert collect_sorted_rows(jobs.approx_students_per_course(spark, folder)) == [
        (course_id, row_count, approx_count(student_count))
        for course_id, row_count, student_count in collect_sorted_rows(exact)
    ]


def test_large_course_estimate_is_unaffected_by_row_order_and_duplicates(spark):
    registration_df = spark.range(300_000).selectExpr(
        "id AS student_id", "3L AS course_id"
    )
    null_students_df = spark.range(2).selectExpr(
        "bigint(NULL) AS student_id", "4L AS course_id"
    )
    [(_, _, estimate), empty_course_row] = collect_sorted_rows(
        sketches.estimate_students_per_course(registration_df.union(null_students_df))
    )
    assert (estimate, empty_course_row) == (approx_count(300_000), (4, 2, 0))
    duplicated_df = (
        registration_df.union(registration_df).orderBy(F.hash("student_id")).coalesce(1)
    )
    assert collect_sorted_rows(
        sketches.estimate_students_per_course(duplicated_df)
    ) == [(3, 600_000, estimate)]


def test_active_students(spark, folder):
    changes = run_duckdb_query(
        folder, "SELECT change_ts::DATE, student_id FROM register_changes"
    )
    activity = collect_sorted_rows(changes.drop_null())

    def expected_active_count(end_date, window_days):
        return approx_count(
            len(
                {
                    student
                    for day, student in activity
                    if timedelta(0) <= end_date - day < timedelta(window_days)
                }
            )
        )

    assert collect_sorted_rows(jobs.approx_weekly_active_students(spark, folder)) == [
        (day, expected_active_count(day, 1), expected_active_count(day, 7))
        for day in sorted({day for day, _ in activity})
    ]


def test_score_quantiles(spark, folder):
    exact = run_duckdb_query(
        folder,
        """SELECT course_id, list(score ORDER BY score)
        FROM exam_results JOIN registration ON registration.id = registration_id
        WHERE score IS NOT NULL AND course_id IS NOT NULL GROUP BY 1""",
    )
    estimates = collect_sorted_rows(jobs.approx_score_quantiles(spark, folder))
    for (course_id, scores), estimate_row in zip(
        collect_sorted_rows(exact), estimates, strict=True
    ):
        assert estimate_row[:2] == (course_id, len(scores))
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimate_row[2:], strict=True):
            lower_rank = bisect_left(scores, estimate)
            upper_rank = bisect_right(scores, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank / len(scores) <= quantile + 0.01
                and upper_rank / len(scores) >= quantile - 0.01
            )


def assert_heavy_hitter_bounds(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {
        course_id for course_id, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[0] for row in heavy_hitters}
    for course_id, estimate, total_requests in heavy_hitters:
        assert total_requests == total
        assert (
            0.001 * total
            <= exact_counts[course_id]
            <= estimate
            <= exact_counts[course_id] + 0.001 * total
        )


def test_busiest_courses(spark, folder):
    exact = run_duckdb_query(
        folder,
        """SELECT course_id, count(DISTINCT change_id) FROM register_changes
        WHERE op = 'INSERT' AND course_id IS NOT NULL GROUP BY 1""",
    )
    assert_heavy_hitter_bounds(
        collect_sorted_rows(jobs.approx_busiest_courses(spark, folder)),
        dict(collect_sorted_rows(exact)),
    )


def test_busiest_courses_when_cardinality_exceeds_sketch_capacity(spark):
    changes_df = spark.range(500_000).selectExpr(
        "id AS change_id",
        "'INSERT' AS op",
        "CASE WHEN id < 100000 THEN id % 100 WHEN id < 149900 THEN 100 + id % 100 ELSE id END AS course_id",
    )
    heavy_hitters = collect_sorted_rows(
        sketches.estimate_busiest_courses(changes_df, 0.002)
    )
    assert_heavy_hitter_bounds(
        heavy_hitters,
        dict(collect_sorted_rows(changes_df.groupBy("course_id").count())),
    )
