import logging
from datetime import datetime

import pytest

from rollbook import open_tables
from rollbook.plans.standing import jobs, term
from rollbook.sources.tables import list_version_names
from tests.odd_records import NEW_YEAR
from tests.support import collect_sorted_rows

MONDAY = datetime(2025, 1, 6, 8, 0, 0, 250)
TUESDAY = datetime(2025, 1, 7)

# Student 1 has failed one course twice, and student 2 once.
RECORDS = {
    "student": [(1, "S1", "active", 170), (2, "S2", "Graduate", 27)],
    "registration": [(1, 1, 1), (2, 2, 1)],
    "exam_results": [
        (1, 1, 10, None, "FAIL"),
        (2, 1, 20, None, "FAIL"),
        (3, 2, 30, None, "FAIL"),
    ],
}


def build_warnings(student_id, count, first_id):
    return [
        (first_id + day, student_id, "Missed Exam", datetime(2024, 5, 1 + day, 9))
        for day in range(count)
    ]


def test_issue_warnings_is_idempotent_per_run_time(spark, exports, out):
    source = exports(**RECORDS)
    jobs.issue_warnings(spark, source, out, MONDAY)
    jobs.issue_warnings(spark, source, out, MONDAY)
    jobs.issue_warnings(spark, out, out, TUESDAY)
    assert collect_sorted_rows(jobs.issue_warnings(spark, out, out, TUESDAY)) == [
        (1, 1, "fail in2course", datetime(2025, 1, 6, 8), False),
        (2, 1, "fail in2course", TUESDAY, True),
    ]


def test_students_with_three_warnings_are_suspended_and_audited_once(
    spark, exports, out, caplog
):
    source = exports(
        student=[
            (1, "S1", "active", 0),
            (2, "S2", "suspended", 0),
            (3, "S3", "Suspended", 0),
        ],
        student_warning=build_warnings(1, 3, 10)
        + build_warnings(2, 2, 20)
        + build_warnings(3, 4, 30)
        + build_warnings(None, 3, 40),
    )
    with caplog.at_level(logging.INFO, "rollbook"):
        jobs.suspend_students(spark, source, out, MONDAY)
        jobs.suspend_students(spark, source, out, MONDAY)
    assert "Student suspension process completed." in caplog.messages

    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["student"], "id", "academic_status") == [
        (1, "Suspended"),
        (2, "suspended"),
        (3, "Suspended"),
    ]
    assert collect_sorted_rows(tables["audit_trail"]) == [
        (5, "Student", "UPDATE", "2024-05-03", "2025-01-06 08:00:00.000250", MONDAY),
        (6, "Student", "UPDATE", "2024-05-04", "2025-01-06 08:00:00.000250", MONDAY),
    ]


def test_close_term_publishes_all_four_steps_as_one_version(spark, exports, out):
    source = exports(
        **RECORDS,
        student_warning=build_warnings(1, 2, 1),
        score_updates=[(1, 1, 1, 85), (2, 2, 9, 0)]
    )
    for _ in range(2):
        standing_df = jobs.close_term(spark, source, out, TUESDAY)
        assert collect_sorted_rows(standing_df) == [
            (1, "Suspended", 3, 1, 1),
            (2, "Graduate", 0, 1, 0),
        ]
    assert len(list_version_names(spark, out)) == 1

    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["exam_results"], "id", "score", "grade") == [
        (1, 85, "B+"),
        (2, 20, "F"),
        (3, 30, "F"),
    ]
    assert collect_sorted_rows(tables["student_warning"])[2:] == [
        (3, 1, "fail in2course", TUESDAY)
    ]
    assert collect_sorted_rows(tables["audit_trail"], "id", "old_data") == [
        (5, "2025-01-07")
    ]
    assert collect_sorted_rows(tables["rolled_back_updates"], "batch_id") == [(2,)]


def test_daily_runs_resume_after_failure_and_suspend_on_third_day(
    spark, exports, out, monkeypatch
):
    source = exports(**RECORDS, student_warning=build_warnings(2, 3, 1))
    attempted_days = []
    original_warn_and_suspend = term.warn_and_suspend

    def fail_once_on_second_day(tables, failing_df, run_time):
        attempted_days.append(run_time.day)
        if attempted_days == [1, 2]:
            raise InterruptedError
        return original_warn_and_suspend(tables, failing_df, run_time)

    monkeypatch.setattr(term, "warn_and_suspend", fail_once_on_second_day)
    with pytest.raises(InterruptedError):
        jobs.repeated_standing_runs(spark, source, out, NEW_YEAR)
    standing_df = jobs.repeated_standing_runs(spark, source, out, NEW_YEAR)
    assert collect_sorted_rows(standing_df) == [
        (1, "Suspended", 3, 1, 3),
        (2, "Suspended", 3, 3, 1),
    ]
    assert attempted_days == [1, 2, 2, 3]

    tables = open_tables(spark, out)
    assert len(list_version_names(spark, out)) == 3
    assert collect_sorted_rows(tables["student_warning"], "id") == [
        (id,) for id in range(1, 7)
    ]
    assert collect_sorted_rows(tables["audit_trail"], "id") == [
        (id,) for id in range(5, 9)
    ]
