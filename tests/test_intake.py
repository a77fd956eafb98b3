"""Test the tables that intake jobs write. Their return values are checked against the reference SQL elsewhere."""

from datetime import datetime

from rollbook import open_tables
from rollbook.plans.intake import jobs
from tests.odd_records import NEW_YEAR
from tests.support import collect_sorted_rows


def build_load_lines(target_table, *lines):
    return [
        {
            "line_id": line_id,
            "load_id": 1,
            "target_table": target_table,
            "op": "INSERT",
            **line,
        }
        for line_id, line in enumerate(lines, 1)
    ]


def student(student_id, name, **overrides):
    return {
        "student_id": student_id,
        "name": name,
        "academic_status": "Enrolled",
        "total_credits": 0,
        **overrides,
    }


def course(course_id, **overrides):
    return {
        "course_id": course_id,
        "name": f"C{course_id}",
        "credit_hours": 3,
        **overrides,
    }


def test_generated_student_ids_exceed_explicit_ids(spark, exports, out):
    lines = build_load_lines(
        "student",
        student(None, "S5 "),
        student(20, ""),
        student(20, "S20"),
        student(20, "Late"),
        student(1, "Again"),
    )
    jobs.load_students(
        spark,
        exports(student=[(1, "S1", "Graduate", 9)], intake_rows=lines),
        out,
        NEW_YEAR,
    )
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["student"]) == [
        (1, "S1", "Graduate", 9),
        (20, "S20", "Enrolled", 0),
        (21, "S5 ", "Enrolled", 0),
    ]
    assert collect_sorted_rows(
        tables["refused_students"], "line_id", "name", "outcome"
    ) == [
        (2, "", "MISSING_VALUE"),
        (4, "Late", "DUPLICATE_KEY"),
        (5, "Again", "DUPLICATE_KEY"),
    ]


def test_prerequisites_resolve_within_a_load_but_not_across_loads(spark, exports, out):
    lines = build_load_lines(
        "course",
        course(2, prerequisite_course_id=1),
        course(1),
        course(3, load_id=2),
        course(4, load_id=2, prerequisite_course_id=1),
    )
    jobs.load_courses(spark, exports(intake_rows=lines), out, NEW_YEAR)
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["course"]) == [
        (1, "C1", 3, None, None),
        (2, "C2", 3, 1, None),
    ]
    assert collect_sorted_rows(tables["refused_courses"], "course_id", "defect") == [
        (3, None),
        (4, "PREREQUISITE_NOT_FOUND"),
    ]


def test_rejected_exams_preserve_raw_date_string(spark, exports, out):
    lines = build_load_lines(
        "exam",
        *(
            {"exam_date": raw_date, "exam_type": "MID"}
            for raw_date in ("15/12/2024", "2024-12-15")
        ),
    )
    jobs.load_exams(spark, exports(intake_rows=lines), out, NEW_YEAR)
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["exam"]) == [
        (1, None, datetime(2024, 12, 15), "MID")
    ]
    assert collect_sorted_rows(tables["refused_exams"], "exam_date", "outcome") == [
        ("15/12/2024", "BAD_DATE")
    ]


def test_scores_and_statuses_are_zipped_by_position_and_stored_ungraded(
    spark, exports, out
):
    mark_sheet = {
        "registration_id": 1,
        "scores": ["100", "absent", "79.5"],
        "statuses": ["PASS", "FAIL"],
    }
    input_dir = exports(
        registration=[(1, 1, 1)],
        exam_results=[(7, 1, 1, "F", "FAIL")],
        intake_rows=build_load_lines("exam_results", mark_sheet),
    )
    jobs.load_exam_results(spark, input_dir, out, NEW_YEAR)
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["exam_results"]) == [
        (7, 1, 1, "F", "FAIL"),
        (8, 1, 100, None, "PASS"),
        (9, 1, 80, None, None),
    ]
    assert collect_sorted_rows(
        tables["refused_marks"], "list_position", "score_text", "outcome"
    ) == [(2, "absent", "BAD_NUMBER")]


def test_warning_timestamps_are_truncated_to_seconds(spark, exports, out):
    lines = build_load_lines(
        "student_warning",
        {"student_id": 9},
        {"warning_reason": ""},
        {"warning_reason": "x" * 256},
    )
    jobs.load_warnings(
        spark, exports(intake_rows=lines), out, datetime(2025, 2, 3, 4, 5, 6, 999_999)
    )
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["student_warning"]) == [
        (1, None, None, datetime(2025, 2, 3, 4, 5, 6))
    ]
    assert collect_sorted_rows(tables["refused_warnings"], "line_id", "outcome") == [
        (1, "STUDENT_NOT_FOUND"),
        (3, "TOO_LONG"),
    ]


def test_course_updates_set_nulls_and_quarantine_only_constraint_violations(
    spark, exports, out
):
    def build_update(course_id, *columns, **values):
        return {
            "op": "UPDATE",
            "course_id": course_id,
            "set_columns": list(columns),
            **values,
        }

    lines = build_load_lines(
        "course",
        build_update(
            2, "name", "prerequisite_course_id", name="Physics", professor_id=99
        ),
        build_update(2, "name", "professor_id", name="Lost", professor_id=99),
        build_update(2, "credit_hours"),
        build_update(10, "credit_hours"),
    )
    jobs.update_courses(
        spark, exports(course=[(2, "C2", 3, 2, None)], intake_rows=lines), out, NEW_YEAR
    )
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["course"]) == [(2, "Physics", 3, None, None)]
    assert collect_sorted_rows(
        tables["refused_course_updates"], "line_id", "outcome"
    ) == [
        (2, "PROFESSOR_NOT_FOUND"),
        (3, "MISSING_VALUE"),
    ]


def test_deleting_courses_never_cascades(spark, exports, out):
    courses = [
        (1, "C1", 3, None, None),
        (2, "C2", 3, 1, None),
        (3, "C3", 3, 3, None),
        (4, "C4", 3, None, None),
    ]
    lines = build_load_lines(
        "course", *({"op": "DELETE", "course_id": id} for id in range(1, 6))
    )
    jobs.delete_courses(
        spark,
        exports(course=courses, registration=[(1, 1, 4)], intake_rows=lines),
        out,
        NEW_YEAR,
    )
    assert collect_sorted_rows(open_tables(spark, out)["course"]) == [
        courses[0],
        courses[3],
    ]


def test_student_merge_applies_operations_in_order(spark, exports, out):
    lines = build_load_lines(
        "student",
        student(1, "Too early"),
        student(1, None, op="DELETE"),
        student(1, "Nobody", op="UPDATE", set_columns=["name"]),
        student(1, "Back"),
        student(1, None, op="UPDATE", set_columns=["total_credits"], total_credits=30),
        student(1, "", op="UPDATE", set_columns=["name", "total_credits"]),
        student(2, None, op="DELETE"),
    )
    existing_students = [(1, "S1", "Graduate", 9), (2, "S2", "Graduate", 9)]
    input_dir = exports(
        student=existing_students, registration=[(1, 2, 1)], intake_rows=lines
    )
    assert collect_sorted_rows(
        jobs.merge_student_intake(spark, input_dir, out, NEW_YEAR)
    ) == [(1, "Back", "Enrolled", 30), existing_students[1]]
    assert collect_sorted_rows(
        open_tables(spark, out)["refused_student_lines"], "line_id", "outcome"
    ) == [
        (1, "DUPLICATE_KEY"),
        (6, "MISSING_VALUE"),
        (7, "STILL_IN_USE"),
    ]
