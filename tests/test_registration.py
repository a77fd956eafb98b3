from datetime import datetime
from pathlib import Path

import pytest

from rollbook import open_tables
from rollbook.operators.constraints import ConstraintViolation
from rollbook.plans.registration import jobs
from rollbook.sources.tables import list_version_names
from tests.odd_records import NEW_YEAR
from tests.support import collect_sorted_rows, write_rows

NOON = datetime(2025, 3, 1, 12, 0, 0, 500)
PREREQUISITE_ERROR = (
    "PREREQUISITE_NOT_MET",
    -20001,
    "Prerequisite not met for the course.",
)

STUDENTS = [(id, f"S{id}", "Undergraduate", 20) for id in range(1, 9)]
COURSES = [
    (1, "Basic", 3, None, None),
    (2, "Intermediate", 3, 1, None),
    (3, "Advanced", 3, 2, None),
]


def insert(change_id, student_id, course_id, txn_id=1):
    return change_id, txn_id, "INSERT", None, student_id, course_id, None


def build_registration_change(
    change_id, op, registration_id, student_id=None, course_id=None
):
    return change_id, 1, op, registration_id, student_id, course_id, None


def test_eligibility_requires_exact_pass_status_in_direct_prerequisite(spark, exports):
    statuses_by_student = {
        1: [],
        2: ["FAIL"],
        3: [None, "pass"],
        4: ["FAIL", "PASS"],
        5: ["PASS", "PASS"],
        None: ["PASS"],
    }
    source = exports(
        course=COURSES,
        registration=[
            (id, student_id, 2) for id, student_id in enumerate(statuses_by_student)
        ],
        exam_results=[
            (10 * id + attempt, id, 99, None, status)
            for id, attempts in enumerate(statuses_by_student.values())
            for attempt, status in enumerate(attempts)
        ],
        register_changes=[
            insert(id, student_id, 3)
            for id, student_id in enumerate(statuses_by_student)
        ]
        + [insert(6, None, 1), insert(7, 4, 9), insert(8, 4, None)],
    )
    assert [
        verdict
        for _, verdict in collect_sorted_rows(
            jobs.eligibility_check(spark, source), "change_id", "verdict"
        )
    ] == [
        *["PREREQUISITE_NOT_MET"] * 3,
        *["ELIGIBLE"] * 2,
        "PREREQUISITE_NOT_MET",
        "ELIGIBLE",
        *["COURSE_NOT_FOUND"] * 2,
    ]


def test_registration_inserts_audits_and_quarantines_idempotently(spark, exports, out):
    requests = [
        insert(1, 1, 1),
        insert(2, 2, 2),
        insert(3, 99, 1),
        insert(4, None, 1),
        insert(5, 1, 1),
    ]
    source = exports(
        student=STUDENTS,
        course=COURSES,
        registration=[(40, 1, 1)],
        register_changes=requests * 2,
    )
    first_run_rows = collect_sorted_rows(
        jobs.register_students(spark, source, out, NOON)
    )
    assert (
        collect_sorted_rows(jobs.register_students(spark, source, out, NOON))
        == first_run_rows
    )

    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["registration"]) == [
        (40, 1, 1),
        (41, 1, 1),
        (42, None, 1),
        (43, 1, 1),
    ]
    assert collect_sorted_rows(tables["audit_trail"]) == [
        (1, "Register", "INSERTING", None, "STUDENT ID = 1 ,COURCE ID = 1", NOON),
        (2, "Register", "INSERTING", None, "STUDENT ID =  ,COURCE ID = 1", NOON),
        (3, "Register", "INSERTING", None, "STUDENT ID = 1 ,COURCE ID = 1", NOON),
    ]
    assert collect_sorted_rows(tables["refused_requests"]) == [
        (2, 2, 2, *PREREQUISITE_ERROR),
        (3, 99, 1, "STUDENT_NOT_FOUND", None, None),
    ]


def test_strict_mode_raises_on_rejected_request_without_publishing(spark, exports, out):
    source = exports(
        student=STUDENTS,
        course=COURSES,
        register_changes=[insert(1, 1, 1), insert(2, 1, 2)],
    )
    with pytest.raises(
        ConstraintViolation, match="-20001.*Prerequisite not met for the course"
    ):
        jobs.register_students(spark, source, out, NEW_YEAR, strict=True)
    assert list_version_names(spark, out) == []


def test_rolled_back_transaction_writes_no_registration_or_audit_rows(
    spark, exports, out
):
    requests = [
        insert(1, 1, 1, txn_id=7),
        insert(2, 2, 1, txn_id=8),
        insert(3, 1, 2, txn_id=7),
    ]
    jobs.register_students_strict(
        spark,
        exports(student=STUDENTS, course=COURSES, register_changes=requests),
        out,
        NEW_YEAR,
    )
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["registration"]) == [(1, 2, 1)]
    assert collect_sorted_rows(tables["audit_trail"], "id", "new_data") == [
        (1, "STUDENT ID = 2 ,COURCE ID = 1")
    ]
    assert collect_sorted_rows(
        tables["undone_requests"], "change_id", "error_code"
    ) == [(1, None), (3, -20001)]


def test_insert_and_subsequent_delete_are_both_audited(spark, exports, out):
    source = exports(
        student=STUDENTS,
        course=COURSES,
        registration=[(3, 3, 3)],
        exam_results=[(1, 3, 70, None, "PASS")],
        register_changes=[
            insert(1, 2, 1),
            build_registration_change(2, "DELETE", 4, 8, 8),
            build_registration_change(3, "DELETE", 4),
            build_registration_change(4, "DELETE", 3),
        ],
    )
    jobs.register_students(spark, source, out, NOON)
    for _ in range(2):
        outcomes_df = jobs.drop_registrations(spark, out, out, NOON)
        assert collect_sorted_rows(outcomes_df, "change_id", "outcome") == [
            (2, "DELETED"),
            (3, "NOT_FOUND"),
            (4, "HAS_RESULTS"),
        ]

    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["registration"]) == [(3, 3, 3)]
    assert collect_sorted_rows(tables["audit_trail"]) == [
        (1, "Register", "INSERTING", None, "STUDENT ID = 2 ,COURCE ID = 1", NOON),
        (2, "Register", "DELETING", "STUDENT ID = 2 ,COURCE ID = 1", None, NOON),
    ]
    assert collect_sorted_rows(tables["refused_drops"]) == [(4, 3, "HAS_RESULTS")]


def test_merge_skips_audit_for_updates_and_records_rejection_reasons(
    spark, exports, out
):
    changes = [
        build_registration_change(1, "DELETE", 1),
        insert(2, 4, 1),
        build_registration_change(3, "UPDATE", 2, 5, 3),
        build_registration_change(4, "UPDATE", 2, 99, 3),
        build_registration_change(5, "UPDATE", 1, 5, 1),
        insert(6, 4, 2),
        build_registration_change(7, "delete", 2),
    ]
    source = exports(
        student=STUDENTS,
        course=COURSES,
        registration=[(1, 1, 1), (2, 2, 1)],
        register_changes=changes,
    )
    assert collect_sorted_rows(
        jobs.apply_register_changes(spark, source, out, NEW_YEAR)
    ) == [(2, 5, 3, "UPDATED"), (3, 4, 1, "INSERTED")]
    tables = open_tables(spark, out)
    assert tables["registration"].columns == ["id", "student_id", "course_id"]
    assert collect_sorted_rows(
        tables["audit_trail"], "id", "operation", "old_data", "new_data"
    ) == [
        (1, "DELETING", "STUDENT ID = 1 ,COURCE ID = 1", None),
        (2, "INSERTING", None, "STUDENT ID = 4 ,COURCE ID = 1"),
    ]
    assert collect_sorted_rows(tables["refused_changes"], "change_id", "outcome") == [
        (4, "STUDENT_NOT_FOUND"),
        (5, "NOT_FOUND"),
        (6, "PREREQUISITE_NOT_MET"),
        (7, "UNKNOWN_OP"),
    ]


def test_merge_handles_nulls_and_duplicate_rows(spark, exports, out):
    changes = [
        build_registration_change(1, "DELETE", 1),
        insert(2, 1, 2),
        build_registration_change(3, "DELETE", 2),
        insert(4, None, 2),
        insert(5, None, 1),
        build_registration_change(6, "UPDATE", 3, None, None),
        build_registration_change(7, "DELETE", None),
        build_registration_change(8, None, 1),
        build_registration_change(9, "DELETE", 2),
        build_registration_change(10, "DELETE", 4),
        build_registration_change(11, "UPDATE", 900, 1, 1),
    ]
    source = exports(
        student=STUDENTS,
        course=COURSES,
        registration=[
            (1, 1, 1),
            (2, None, None),
            (2, None, None),
            (3, None, 1),
            (4, 4, None),
            (50, 5, 3),
        ],
        exam_results=[
            (id, registration_id, 1, None, "PASS")
            for id, registration_id in enumerate([1, 1, 3, None])
        ]
        + [(9, 4, None, None, None)],
        register_changes=changes * 2,
    )
    assert collect_sorted_rows(
        jobs.apply_register_changes(spark, source, out, NEW_YEAR)
    ) == [
        (1, 1, 1, "KEPT"),
        (3, None, None, "UPDATED"),
        (4, 4, None, "KEPT"),
        (50, 5, 3, "KEPT"),
        (51, 1, 2, "INSERTED"),
        (52, None, 1, "INSERTED"),
    ]
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["audit_trail"], "id", "operation") == [
        (1, "INSERTING"),
        (2, "DELETING"),
        (3, "DELETING"),
        (4, "INSERTING"),
    ]
    assert collect_sorted_rows(tables["refused_changes"], "change_id", "outcome") == [
        (1, "HAS_RESULTS"),
        (4, "PREREQUISITE_NOT_MET"),
        (7, "NOT_FOUND"),
        (8, "UNKNOWN_OP"),
        (9, "NOT_FOUND"),
        (9, "NOT_FOUND"),
        (10, "HAS_RESULTS"),
        (11, "NOT_FOUND"),
    ]


def test_merge_continues_id_sequence_when_no_existing_rows_match(spark, exports):
    source = exports(
        course=COURSES, registration=[(-5, 1, 1)], register_changes=[insert(1, None, 1)]
    )
    assert collect_sorted_rows(jobs.apply_register_changes(spark, source)) == [
        (-5, 1, 1, "KEPT"),
        (-4, None, 1, "INSERTED"),
    ]


def test_incremental_run_audits_only_new_changes(spark, exports, out):
    source = exports(
        register_changes=[insert(5, 1, 1), build_registration_change(6, "UPDATE", 1)]
    )
    jobs.audit_register_changes(spark, source, out, NEW_YEAR)
    late_changes = [insert(5, 1, 1), build_registration_change(2, "DELETE", 1, None, 4)]
    write_rows(
        Path(source) / "register_changes.parquet" / "part-1.parquet",
        "register_changes",
        late_changes,
    )
    assert collect_sorted_rows(
        jobs.audit_register_changes(spark, out, out, NOON), "change_id", "id"
    ) == [(2, 2), (5, 1)]
    assert collect_sorted_rows(open_tables(spark, out)["audit_trail"]) == [
        (1, "Register", "INSERTING", None, "STUDENT ID = 1 ,COURCE ID = 1", None),
        (2, "Register", "DELETING", "STUDENT ID =  ,COURCE ID = 4", None, None),
    ]


def test_audit_trail_replay_reconstructs_enrollment_intervals(spark, exports):
    payload = "STUDENT ID = -7 ,COURCE ID = 3"
    days = [datetime(2024, 12, day) for day in range(1, 8)]
    operations = [
        "DELETING",
        "DELETING",
        "INSERTING",
        "INSERTING",
        "DELETING",
        "DELETING",
        "INSERTING",
    ]
    audit_rows = [
        (9 - day.day, "Register", operation, payload, payload, day)
        for day, operation in zip(days, operations)
    ]
    ignored_rows = [
        (20, "Student", "DELETING", payload, None, NOON),
        (21, "Register", "DELETING", payload, None, None),
        (22, "Register", "INSERTING", None, "STUDENT ID =  ,COURCE ID = 3", NOON),
    ]
    assert collect_sorted_rows(
        jobs.replay_audit_trail(
            spark, exports(audit_trail=audit_rows + ignored_rows), with_feed=False
        )
    ) == [
        (-7, 3, 1, None, days[0]),
        (-7, 3, 2, days[2], days[4]),
        (-7, 3, 3, days[6], None),
    ]
