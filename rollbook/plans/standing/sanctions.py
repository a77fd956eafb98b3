"""Warning and suspension rules.

Neither rule is idempotent: every run warns failing students again and writes new audit records for
already suspended students. Three runs over unchanged results therefore suspend a failing student.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit

from rollbook.functions.clock import (
    timestamp_literal,
    format_timestamp,
    timestamp_literal_seconds,
)
from rollbook.functions.grades import is_fail
from rollbook.functions.text import format_date, render_template
from rollbook.operators.changes import update_rows
from rollbook.operators.joins import count_by, select_with_key
from rollbook.operators.ordering import assign_ids, next_id
from rollbook.plans.results import join_results_to_registrations
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.tables import TableMap

FAILS_TO_WARN = 2
WARNINGS_TO_SUSPEND = 3

# Text used in stored warning and suspension records, and the starting audit ID.
WARNING_REASON = "fail in{fail_count}course"
SUSPENDED = "Suspended"
AUDITED_TABLE = "Student"
AUDITED_OPERATION = "UPDATE"
SUSPENSION_COMPLETED = "Student suspension process completed."
FIRST_AUDIT_ID = 5


def failing_students(
    exam_results: DataFrame, registration: DataFrame, min_fails: int = FAILS_TO_WARN
) -> DataFrame:
    """Return the ``fail_count`` of each student with at least ``min_fails`` failed results."""
    return (
        join_results_to_registrations(exam_results.filter(is_fail()), registration)
        .groupBy("student_id")
        .agg(count("*").alias("fail_count"))
        .filter(col("fail_count") >= min_fails)
    )


def issue_warnings(
    student_warning: DataFrame, failing: DataFrame, run_time: datetime
) -> Outputs:
    """Append one warning for each of the ``failing`` students."""
    return issue_warnings_from_id(failing, next_id(student_warning), run_time)


def issue_warnings_from_id(
    failing: DataFrame, first_id: int, run_time: datetime
) -> Outputs:
    """Append warnings like ``issue_warnings``, using ``first_id`` as the next available ID."""
    failing_with_ids = assign_ids(
        failing, [asc_nulls_last("student_id")], start=first_id
    )
    warnings = failing_with_ids.select(
        "id",
        "student_id",
        render_template(WARNING_REASON).alias("warning_reason"),
        timestamp_literal_seconds(run_time).alias("warning_date"),
    )
    return {"student_warning": Append(warnings)}


def with_warning_count(student: DataFrame, student_warning: DataFrame) -> DataFrame:
    """Return each student's ``academic_status`` and ``warning_count``."""
    return (
        select_with_key(student, "student_id", "academic_status")
        .join(
            count_by(student_warning, "student_id", "warning_count"),
            "student_id",
            "left",
        )
        .fillna({"warning_count": 0})
    )


def suspension_candidates(
    student: DataFrame,
    student_warning: DataFrame,
    min_warnings: int = WARNINGS_TO_SUSPEND,
) -> DataFrame:
    """Return students with at least ``min_warnings`` warnings.

    ``old_status`` is the current academic status and ``old_date`` is the date of the latest warning.
    """
    return (
        student_warning.groupBy("student_id")
        .agg(count("*").alias("warning_count"), F.max("warning_date").alias("old_date"))
        .filter(col("warning_count") >= min_warnings)
        .join(select_with_key(student, "student_id", "academic_status"), "student_id")
        .select("student_id", col("academic_status").alias("old_status"), "old_date")
    )


def next_suspension_audit_id(audit_trail: DataFrame) -> int:
    return max(next_id(audit_trail), FIRST_AUDIT_ID)


def build_suspension_audit_columns(
    last_warning_date: Column, run_time: datetime
) -> list[Column]:
    """Build the suspension audit columns, except ``id``. ``old_data`` and ``new_data`` hold times, not statuses."""
    return [
        lit(AUDITED_TABLE).alias("table_name"),
        lit(AUDITED_OPERATION).alias("operation"),
        format_date(last_warning_date).alias("old_data"),
        lit(format_timestamp(run_time)).alias("new_data"),
        timestamp_literal(run_time).alias("audit_ts"),
    ]


def suspension_audit(tables: TableMap, run_time: datetime) -> DataFrame:
    """Build one audit record per suspension candidate, including their ``student_id``."""
    candidates = suspension_candidates(
        tables["student"], tables["student_warning"]
    ).drop("old_status")
    candidates_with_ids = assign_ids(
        candidates,
        ["student_id"],
        start=next_suspension_audit_id(tables["audit_trail"]),
    )
    return candidates_with_ids.select(
        "student_id", "id", *build_suspension_audit_columns(col("old_date"), run_time)
    )


def suspend_students(tables: TableMap, run_time: datetime) -> Outputs:
    """Suspend all candidates and append their audit records. The updated student table has an ``audited`` flag."""
    audit_records = suspension_audit(tables, run_time)
    suspensions = audit_records.select(
        col("student_id").alias("id"),
        lit(SUSPENDED).alias("academic_status"),
        lit(True).alias("audited"),
    )
    return {
        "student": update_rows(tables["student"], suspensions).fillna(
            {"audited": False}
        ),
        "audit_trail": Append(audit_records),
    }
