from rollbook.plans.quality import jobs
from tests.odd_records import NEW_YEAR
from tests.support import collect_sorted_rows


def test_constraint_summary_counts_violations_by_type(spark, exports):
    source = exports(
        professor=[(1, "P1", "é" * 128), (1, "", "Law"), (None, None, "Law")],
        course=[(1, "C1", 3, 1, 1), (2, "C2", 3, 7, None)],
    )
    summary = collect_sorted_rows(jobs.constraint_summary(spark, source))
    assert [row for row in summary if row[3]] == [
        ("course", "FOREIGN_KEY", "prerequisite_course_id", 1),
        ("professor", "MAX_LENGTH", "department", 1),
        ("professor", "NOT_NULL", "name", 2),
        ("professor", "PRIMARY_KEY", "id", 2),
    ]
    assert [constraint_type for _, constraint_type, _, _ in summary].count(
        "FOREIGN_KEY"
    ) == 7
    assert ("audit_trail", "PRIMARY_KEY", "id", 0) in summary


def test_intake_checks_report_each_violation(spark, exports):
    student = {
        "target_table": "student",
        "op": "INSERT",
        "name": "S",
        "academic_status": " ",
        "total_credits": 0,
    }
    course = {
        "target_table": "course",
        "op": "INSERT",
        "name": "é" * 128,
        "credit_hours": None,
    }
    intake_rows = [
        {**student, "line_id": 1, "student_id": 1},
        {**student, "line_id": 2, "student_id": 2, "name": ""},
        {**student, "line_id": 3, "student_id": 2, "name": "x" * 255},
        {**student, "line_id": 4},
        {**course, "line_id": 5},
    ]
    source = exports(student=[(1, "S1", "Enrolled", 0)], intake_rows=intake_rows * 2)
    assert collect_sorted_rows(jobs.check_primary_keys(spark, source)) == [
        ("course", None, False, 1, 5),
        ("student", 1, True, 1, 1),
        ("student", 2, False, 2, 2),
    ]
    assert collect_sorted_rows(jobs.check_not_null(spark, source)) == [
        (2, "student", "name"),
        (5, "course", "credit_hours"),
    ]
    assert collect_sorted_rows(jobs.check_lengths(spark, source)) == [
        (5, "name", 256, 255)
    ]


def test_foreign_key_check_ignores_null_references(spark, exports):
    source = exports(
        course=[(1, "C1", 3, 1, None)], registration=[(5, 8, 9), (6, None, 1)]
    )
    assert collect_sorted_rows(jobs.check_foreign_keys(spark, source)) == [
        ("registration", "course_id", 5, "course", 9),
        ("registration", "student_id", 5, "student", 8),
    ]


def test_academic_status_is_validated_against_warning_count(spark, exports):
    standings = [
        ("Suspended", 3),
        ("Suspended", 2),
        ("suspended ", 3),
        ("Enrolled", 3),
        ("Enrolled", 2),
    ]
    source = exports(
        student=[(id, "S", status, 0) for id, (status, _) in enumerate(standings)],
        student_warning=[
            (10 * id + index, id, None, NEW_YEAR)
            for id, (_, count) in enumerate(standings)
            for index in range(count)
        ],
    )
    assert collect_sorted_rows(
        jobs.standing_conflicts(spark, source), "student_id", "finding"
    ) == [
        (1, "TOO_FEW_WARNINGS"),
        (2, "MISSPELLED_STATUS"),
        (3, "NOT_YET_SUSPENDED"),
    ]
