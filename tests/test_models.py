"""Test models for agreement with reference solutions, holdout accuracy and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from rollbook.plans.models import jobs, recommendation
from rollbook.plans.models.timetable import StoppingCriteria
from rollbook.sources.scratch import scratch_scope
from tests.support import (
    run_duckdb_query,
    collect_sorted_rows,
    list_scratch_tables,
    write_exports,
)

FAILURE_LABELS_SQL = """
    SELECT registration.id, student_id, course_id, count(*) FILTER (status = 'PASS') = 0 AS failed
    FROM registration JOIN exam_results ON registration.id = registration_id
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND status IN ('PASS', 'FAIL') GROUP BY 1, 2, 3
"""
AVERAGE_SCORES_SQL = """
    SELECT registration.id, student_id, course_id, avg(score) AS score
    FROM registration JOIN exam_results ON registration.id = registration_id
    WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3
"""


def newest(query: str, comparison: str = "=") -> str:
    return (
        f"FROM ({query}) QUALIFY id {comparison} max(id) OVER (PARTITION BY student_id)"
    )


def test_difficulty_matches_closed_form_ridge_solution(spark, small_sample):
    scores_sql = "SELECT student_id, course_id, score FROM exam_results JOIN registration AS r ON r.id = registration_id"
    students, courses, scores = (
        column.to_numpy()
        for column in run_duckdb_query(small_sample, scores_sql).drop_null().columns
    )
    course_ids = np.unique(courses)
    design = np.hstack(
        [courses[:, None] == course_ids, students[:, None] == np.unique(students)]
    ).astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (scores - scores.mean()),
    )
    assert collect_sorted_rows(jobs.course_difficulty(spark, small_sample)) == [
        (
            id,
            sum(courses == id),
            pytest.approx(scores[courses == id].mean()),
            pytest.approx(adjusted_mean, abs=1e-6),
        )
        for id, adjusted_mean in zip(course_ids, scores.mean() + effects)
    ]


def test_difficulty_ignores_incomplete_rows_and_handles_zero_variance(spark, exports):
    scores = [(1, 70), (1, 70), (2, 0), (3, 0), (4, None), (None, 0), (9, 0)]
    input_dir = exports(
        registration=[(1, 1, 1), (2, None, 1), (3, 1, None), (4, 2, 2)],
        exam_results=[
            (id, registration_id, score, None, None)
            for id, (registration_id, score) in enumerate(scores)
        ],
    )
    assert collect_sorted_rows(jobs.course_difficulty(spark, input_dir)) == [
        (1, 2, 70.0, 70.0)
    ]


def test_risk_ranks_failures_above_passes_and_is_calibrated(spark, sample):
    predictions = jobs.predict_failure(spark, sample).toArrow()
    assert collect_sorted_rows(predictions.drop(["risk"])) == collect_sorted_rows(
        run_duckdb_query(sample, newest(FAILURE_LABELS_SQL))
    )
    risk = predictions["risk"].to_numpy()
    failed = predictions["failed"].to_numpy()
    assert ((0 <= risk) & (risk <= 1)).all()
    assert (risk[failed][:, None] > risk[~failed]).mean() >= 0.75
    assert risk.mean() == pytest.approx(failed.mean(), abs=0.05)


def test_predicted_scores_outperform_mean_baseline(spark, sample):
    predictions = jobs.predict_score(spark, sample).toArrow()
    assert collect_sorted_rows(predictions.drop(["predicted_score"])) == [
        (*keys, pytest.approx(score))
        for *keys, score in collect_sorted_rows(
            run_duckdb_query(sample, newest(AVERAGE_SCORES_SQL))
        )
    ]
    actual = predictions["actual_score"].to_numpy()
    predicted = predictions["predicted_score"].to_numpy()
    train_mean = (
        run_duckdb_query(sample, newest(AVERAGE_SCORES_SQL, "<"))["score"]
        .to_numpy()
        .mean()
    )
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - train_mean
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (jobs.predict_failure, FAILURE_LABELS_SQL),
        (jobs.predict_score, AVERAGE_SCORES_SQL),
    ],
    ids=["risk", "score"],
)
def test_held_out_results_do_not_leak_into_predictions(
    spark, odd, odd_tables, tmp_path, job, rows
):
    held_out_ids = set(run_duckdb_query(odd, newest(rows))["id"].to_pylist())
    flipped_status = {"PASS": "FAIL", "FAIL": "PASS"}
    perturbed_results = [
        (
            (
                id,
                registration_id,
                score and 7,
                grade,
                flipped_status.get(status, status),
            )
            if registration_id in held_out_ids
            else (id, registration_id, score, grade, status)
        )
        for id, registration_id, score, grade, status in odd_tables["exam_results"]
    ]
    perturbed_dir = write_exports(
        tmp_path,
        registration=odd_tables["registration"],
        exam_results=perturbed_results,
    )
    before, after = (
        {row[0]: row[-1] for row in collect_sorted_rows(job(spark, input_dir))}
        for input_dir in (odd, perturbed_dir)
    )
    assert before.keys() == held_out_ids and all(map(math.isfinite, before.values()))
    assert after == pytest.approx(before, rel=1e-9)


@pytest.mark.parametrize("job", [jobs.predict_failure, jobs.predict_score])
@pytest.mark.parametrize("registrations", [1, 2])
def test_predictions_handle_cold_start(spark, exports, job, registrations):
    input_dir = exports(
        registration=[(id, 1, id) for id in range(registrations)],
        exam_results=[(id, id, 60, None, "PASS") for id in range(registrations)],
    )
    [(registration_id, *_, prediction)] = collect_sorted_rows(job(spark, input_dir))
    assert registration_id == registrations - 1 and math.isfinite(prediction)


def histories(input_dir: str) -> dict[int, list[int]]:
    """Return each student's distinct courses, ordered by first registration."""
    base_query = "SELECT student_id, min(id), course_id FROM registration WHERE course_id IN (SELECT id FROM course)"
    courses_by_student = defaultdict(list)
    for student_id, _, course_id in collect_sorted_rows(
        run_duckdb_query(
            input_dir, f"{base_query} AND student_id IS NOT NULL GROUP BY 1, 3"
        )
    ):
        courses_by_student[student_id].append(course_id)
    return courses_by_student


def collect_suggestions(spark, input_dir: str, **options) -> dict[int, list[int]]:
    recommendations = defaultdict(list)
    for student_id, rank, course_id in collect_sorted_rows(
        jobs.recommend_courses(spark, input_dir, **options)
    ):
        recommendations[student_id].append(course_id)
        assert rank == len(set(recommendations[student_id]))
    return recommendations


def test_recommendations_outperform_popularity_baseline(spark, sample):
    train_histories = histories(sample)
    held_out = {
        student: courses.pop()
        for student, courses in train_histories.items()
        if len(courses) >= 3
    }
    enrollment_counts = Counter(
        course for courses in train_histories.values() for course in courses
    )
    popular_courses = sorted(
        enrollment_counts, key=lambda course: (-enrollment_counts[course], course)
    )

    recommendations = collect_suggestions(spark, sample)
    assert recommendations.keys() == held_out.keys()
    for student, courses in recommendations.items():
        assert len(set(courses) - set(train_histories[student])) == len(courses) == 5
    hits = sum(
        course in recommendations[student] for student, course in held_out.items()
    )
    baseline_hits = sum(
        course
        in [
            candidate
            for candidate in popular_courses
            if candidate not in train_histories[student]
        ][:5]
        for student, course in held_out.items()
    )
    assert hits >= 1.5 * baseline_hits


@pytest.mark.parametrize("page", [3, recommendation.PAGE])
def test_recommendations_match_brute_force_scoring(
    spark, odd, odd_tables, monkeypatch, page
):
    monkeypatch.setattr(recommendation, "PAGE", page)
    courses_by_student = histories(odd)
    enrollment_counts = Counter()
    transitions = defaultdict(Counter)
    for courses in courses_by_student.values():
        enrollment_counts.update(courses)
        for lag, weight in ((1, 1), (2, recommendation.SKIP_WEIGHT)):
            for from_course, to_course in zip(courses, courses[lag:]):
                transitions[from_course][to_course] += weight

    def get_top_courses(courses: list[int]) -> list[int]:
        scores = {
            id: enrollment_counts[id] / (enrollment_counts.total() + 1) - 1
            for id, *_ in odd_tables["course"]
        }
        for from_course, weight in zip(
            reversed(courses), (1, recommendation.PREVIOUS_WEIGHT)
        ):
            for id, weighted_count in transitions[from_course].items():
                scores[id] = max(
                    scores[id],
                    weight
                    * (
                        weighted_count
                        / (transitions[from_course].total() + recommendation.SMOOTHING)
                    ),
                )
        return sorted(scores.keys() - set(courses), key=lambda id: (-scores[id], id))[
            :5
        ]

    assert collect_suggestions(spark, odd, hold_out=False) == {
        student: get_top_courses(courses)
        for student, courses in courses_by_student.items()
    }


def test_held_out_courses_do_not_leak_into_recommendations(
    spark, odd, odd_tables, tmp_path
):
    held_out = {
        (student, courses[-1])
        for student, courses in histories(odd).items()
        if len(courses) >= 3
    }
    unused_course_id = odd_tables["course"][-1][0]
    perturbed_registrations = [
        (id, student, unused_course_id if (student, course) in held_out else course)
        for id, student, course in odd_tables["registration"]
    ]
    perturbed_dir = write_exports(
        tmp_path, course=odd_tables["course"], registration=perturbed_registrations
    )
    assert collect_suggestions(spark, perturbed_dir) == collect_suggestions(spark, odd)


def test_recommends_remaining_untaken_courses(spark, exports):
    input_dir = exports(
        course=[(id, f"C{id}", 3, None, None) for id in range(9)],
        registration=[(id, 1, id) for id in range(8)]
        + [(20, 2, 5), (21, 2, 5), (22, 2, 99), (23, None, 1)],
    )
    assert collect_suggestions(spark, input_dir, count=2, hold_out=False) == {
        1: [8],
        2: [6, 7],
    }


def count_students_with_clashes(
    input_dir: str, exams: list[dict], date_column: str
) -> list[int]:
    """For each exam, count the students who have a different exam on the same day."""
    students_by_course = defaultdict(set)
    for course_id, student_id in collect_sorted_rows(
        run_duckdb_query(input_dir, "SELECT course_id, student_id FROM registration")
    ):
        if None not in (course_id, student_id):
            students_by_course[course_id].add(student_id)
    distinct_exams = {
        (
            exam["course_id"],
            exam["exam_date"],
            exam["exam_type"],
            exam[date_column].date(),
        )
        for exam in exams
    }
    daily_exam_counts = Counter(
        (student, day)
        for course_id, _, _, day in distinct_exams
        for student in students_by_course[course_id]
    )
    return [
        sum(
            daily_exam_counts[student, exam[date_column].date()] > 1
            for student in students_by_course[exam["course_id"]]
        )
        for exam in exams
    ]


@pytest.mark.parametrize(("folder", "most"), [("sample", 0.63), ("odd", 1.0)])
def test_timetable_reduces_clashes_and_reports_accurate_counts(
    spark, request, folder, most
):
    folder = request.getfixturevalue(folder)
    exams = jobs.plan_exam_timetable(spark, folder).toArrow().to_pylist()
    source_exams = collect_sorted_rows(
        run_duckdb_query(folder, "SELECT id, exam_date FROM exam")
    )
    assert (
        sorted((exam["exam_id"], exam["exam_date"]) for exam in exams) == source_exams
    )
    exam_days = {exam["exam_date"].date() for exam in exams}
    for exam in exams:
        shift = exam["proposed_date"] - exam["exam_date"]
        assert (
            exam["proposed_date"].date() in exam_days
            and abs(shift.days) < 14
            and shift.seconds == 0
        )

    clashes_before, clashes_after = (
        count_students_with_clashes(folder, exams, date_column)
        for date_column in ("exam_date", "proposed_date")
    )
    assert [exam["clashing_students_before"] for exam in exams] == clashes_before
    assert [exam["clashing_students_after"] for exam in exams] == clashes_after
    assert sum(clashes_after) <= most * sum(clashes_before)


def test_duplicate_exams_are_scheduled_together_and_clash_free_exams_are_unchanged(
    spark, exports
):
    monday = datetime(2025, 1, 13, 9)
    tuesday = datetime(2025, 1, 14, 9)
    summer = datetime(2025, 6, 2, 9)
    input_dir = exports(
        exam=[
            (1, 1, monday, "Final"),
            (2, 1, monday, "Final"),
            (3, 2, monday, "Final"),
            (4, None, tuesday, "Oral"),
            (5, 1, summer, "Resit"),
        ],
        registration=[(1, 1, 1), (2, 1, 2)],
    )
    proposed_dates = dict(
        collect_sorted_rows(
            jobs.plan_exam_timetable(spark, input_dir), "exam_id", "proposed_date"
        )
    )
    assert proposed_dates[1] == proposed_dates[2] and {
        proposed_dates[1],
        proposed_dates[3],
    } == {monday, tuesday}
    assert (proposed_dates[4], proposed_dates[5]) == (tuesday, summer)


def test_timetable_resolves_clashes_without_splitting_long_exam_periods(spark, exports):
    periods = [
        [datetime(year, 1, 1, 9) + timedelta(day) for day in range(days)]
        for year, days in [(2024, 31), (2025, 70)]
    ]
    placeholder_exams = [(None, day) for days in periods for day in days]
    clashing_exams = [
        (course_id, days[-1]) for days in periods for course_id in range(4)
    ]
    input_dir = exports(
        exam=[
            (id, course_id, day, "Final")
            for id, (course_id, day) in enumerate(placeholder_exams + clashing_exams)
        ],
        registration=[
            (4 * student + course_id, student, course_id)
            for student in range(10)
            for course_id in range(4)
        ],
    )
    with scratch_scope(spark):
        exams = jobs.plan_exam_timetable(spark, input_dir).toArrow().to_pylist()
        assert len(list_scratch_tables(spark)) <= 3
    assert sum(count_students_with_clashes(input_dir, exams, "exam_date")) == 80
    assert sum(count_students_with_clashes(input_dir, exams, "proposed_date")) == 0
    assert all(
        exam["proposed_date"] in periods[exam["exam_date"].year - 2024]
        for exam in exams
    )


def test_search_stops_only_when_cost_plateaus_or_reaches_zero():
    criteria = StoppingCriteria(tolerance=0.02, patience=3)
    decreasing_costs = [1000 - 10 * sweep for sweep in range(60)]
    assert not any(
        criteria.reached(decreasing_costs[:num_sweeps]) for num_sweeps in range(1, 61)
    )
    assert not criteria.reached([*decreasing_costs, 409, 500])
    assert criteria.reached([*decreasing_costs, 409, 500, 408])
    assert criteria.reached([7, 0])
