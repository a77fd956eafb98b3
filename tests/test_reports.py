from datetime import datetime, timedelta
from itertools import groupby

import pytest

from rollbook import open_tables
from rollbook.plans.reports import jobs
from tests.odd_records import NEW_YEAR
from tests.support import (
    SQL_STATEMENTS,
    assert_same_table,
    run_duckdb_query,
    printed,
    collect_sorted_rows,
    settings,
)

COURSES = [(1, "db1", 3, None, None), (2, "db2 ", 3, 1, None)]
RECORDS = {
    "registration": [(1, 1, 1), (2, None, 1), (3, 3, 2)],
    "exam_results": [
        (1, 1, 100, "A+", "PASS"),
        (2, 2, 79, "", "pass"),
        (3, 1, None, None, None),
        (4, 3, 1, None, "FAIL"),
    ],
}
EXAMS = [
    (1, 2, datetime(2025, 1, 20, 9), "Final"),
    (2, 1, datetime(2024, 12, 15), "MID"),
    (3, 1, datetime(2025, 1, 1), "Final"),
    (4, 9, datetime(2025, 1, 2), "Final"),
]


@pytest.fixture(autouse=True)
def several_files(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_course_report_lines_are_ordered_by_section(spark, exports, out):
    jobs.course_report_lines(spark, exports(**RECORDS), out, NEW_YEAR, course_id=1)
    assert printed(open_tables(spark, out), "course_report") == [
        "1STUDENT_ID GRADE STATE",
        "1         A+      PASS",
        "         79      pass",
        "1               ",
        "THE NUMBER OF STUDENTS HOW PASS = 1",
        "THE NUMBER OF STUDENTS HOW FAIL = 2",
    ]


def test_course_without_results_reports_zero_totals(spark, exports):
    assert collect_sorted_rows(jobs.course_report_lines(spark, exports(**RECORDS))) == [
        (0, "3STUDENT_ID GRADE STATE"),
        (2, "THE NUMBER OF STUDENTS HOW PASS = 0"),
        (3, "THE NUMBER OF STUDENTS HOW FAIL = 0"),
    ]


def test_sql_course_report_filters_by_course_id(spark, exports):
    source = exports(**RECORDS)
    assert jobs.sql_course_report(spark, source).isEmpty()
    assert collect_sorted_rows(spark.sql("SELECT * FROM course_report(2)")) == [
        (3, 1, None, "FAIL")
    ]
    assert collect_sorted_rows(jobs.course_report(spark, source, course_id=2)) == [
        (2, 4, 3, 1, None, "FAIL")
    ]


def test_all_course_reports_are_ordered_by_course_across_files(
    spark, small_sample, out
):
    rows = collect_sorted_rows(
        jobs.all_course_reports(spark, small_sample, out, NEW_YEAR)
    )
    output_lines = iter(printed(open_tables(spark, out), "course_reports"))
    for _, section_rows in groupby(rows, key=lambda row: row[:2]):
        expected_lines = [line for _, _, line in section_rows]
        assert sorted(next(output_lines) for _ in expected_lines) == expected_lines
    assert next(output_lines, None) is None


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_all_course_reports_preserve_duplicates_and_exclude_orphaned_results(
    spark, exports, out, broadcast_limit
):
    source = exports(
        course=[*COURSES, COURSES[0]],
        registration=[(1, 7, 1), (1, 7, 1), (2, None, 1), (3, 3, 9), (4, 4, None)],
        exam_results=[
            *RECORDS["exam_results"],
            (5, 4, 1, None, "PASS"),
            (6, None, 1, None, "PASS"),
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        jobs.all_course_reports(spark, source, out, NEW_YEAR)
    tables = open_tables(spark, out)
    assert tables["course_reports"].columns == [
        "course_id",
        "section",
        "line",
        "result_id",
    ]
    assert printed(tables, "course_reports") == [
        *["1STUDENT_ID GRADE STATE"] * 2,
        *["7         A+      PASS"] * 2,
        "         79      pass",
        *["7               "] * 2,
        *["THE NUMBER OF STUDENTS HOW PASS = 2"] * 2,
        *["THE NUMBER OF STUDENTS HOW FAIL = 3"] * 2,
        "2STUDENT_ID GRADE STATE",
        "THE NUMBER OF STUDENTS HOW PASS = 0",
        "THE NUMBER OF STUDENTS HOW FAIL = 0",
    ]


def test_schedule_lists_header_then_exams_by_date(spark, exports, out):
    jobs.exam_schedule_lines(spark, exports(course=COURSES, exam=EXAMS), out, NEW_YEAR)
    assert printed(open_tables(spark, out), "exam_schedule") == [
        "CourseName ExamDate ExamType",
        "db1         2024-12-15    MID",
        "db1         2025-01-01    Final",
        "db2          2025-01-20    Final",
    ]


def test_empty_schedule_shows_no_exams_message(spark, exports, out):
    jobs.exam_schedule_lines(
        spark, exports(course=COURSES, exam=EXAMS[3:]), out, NEW_YEAR
    )
    assert printed(open_tables(spark, out), "exam_schedule") == ["NO EXAMS SCHEDUALED"]


def test_student_schedules_show_upcoming_exams_or_no_exams_message(spark, exports, out):
    students = [(id, f"S{id}", "active", 0) for id in (1, 2)]
    source = exports(
        student=students,
        course=COURSES,
        exam=EXAMS,
        registration=[(1, 2, 1), (2, 2, 1), (3, 2, 2)],
    )
    jobs.student_exam_schedules(spark, source, out, NEW_YEAR)
    assert printed(open_tables(spark, out), "student_schedules") == [
        "1\tNO EXAMS SCHEDUALED",
        "2\tCourseName ExamDate ExamType",
        "2\tdb1         2025-01-01    Final",
        "2\tdb2          2025-01-20    Final",
    ]


def test_detects_clashes_with_hundreds_of_exam_times_in_one_day(spark, exports):
    exams = [
        (id, id % 150, datetime(2025, 1, 13) + timedelta(minutes=id % 200), "Oral")
        for id in range(300)
    ]
    source = exports(
        exam=exams,
        registration=[(id, id // 3, id * id * 7 % 150) for id in range(600)]
        + [(600, 0, 50)],
    )
    expected = run_duckdb_query(source, SQL_STATEMENTS["exam_clashes"])
    assert set(expected["same_time"].to_pylist()) == {True, False}
    assert_same_table(jobs.exam_clashes(spark, source), expected)


def test_rankings_and_transcripts_use_best_attempt(spark, exports):
    source = exports(
        student=[(id, f"S{id}", "Enrolled", 0) for id in (1, 2, 3, 4)],
        course=COURSES,
        registration=[(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1)],
        exam_results=[
            (1, 1, 40, None, "FAIL"),
            (2, 2, 79, "W", "PASS"),
            (3, 3, 79, None, "pass"),
            (4, 4, 55, None, "PASS"),
        ],
    )
    assert collect_sorted_rows(jobs.course_rankings(spark, source)) == [
        (1, 1, 79, 1, 3),
        (1, 2, 79, 1, 3),
        (1, 3, 55, 3, 3),
    ]
    assert collect_sorted_rows(jobs.student_transcripts(spark, source)) == [
        (1, 1, "db1", 3, 2, 2, 79, "B", True),
        (2, 1, "db1", 3, 1, 1, 79, "B", False),
        (3, 1, "db1", 3, 1, 1, 55, "C", True),
        (4, 1, "db1", 3, 1, 0, None, None, False),
    ]
