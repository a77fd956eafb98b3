"""Data quality checks for changes that have not been applied yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.operators import constraints
from rollbook.operators.changes import count_affected_rows, union_all
from rollbook.plans.intake.lines import matches_target, get_uploaded_lines
from rollbook.plans.registration.gate import get_submitted_changes
from rollbook.sources.schemas import (
    COURSE,
    EXAM,
    EXAM_RESULTS,
    STUDENT,
    STUDENT_WARNING,
)
from rollbook.sources.tables import TableMap

# Maps each intake string column to the byte limit of its target column.
INTAKE_BYTE_LIMITS = {
    **STUDENT.byte_limits,
    **EXAM.byte_limits,
    **STUDENT_WARNING.byte_limits,
    "statuses": EXAM_RESULTS.byte_limits["status"],
}


def find_primary_key_violations(tables: TableMap) -> DataFrame:
    """Return the uploaded student and course ids that would violate the primary key constraint."""
    violations = union_all(
        constraints.check_primary_key(
            get_uploaded_lines(
                tables["intake_rows"].withColumn("id", col(key)),
                matches_target(spec, "INSERT"),
                ["id"],
            ),
            tables[spec.name],
            F.min("line_id").alias("first_line_id"),
        ).withColumn("target_table", lit(spec.name))
        for spec, key in ((STUDENT, "student_id"), (COURSE, "course_id"))
    )
    # Missing student ids are generated, so a null id is only a violation for courses.
    return violations.filter(
        col("id").isNotNull() | (col("target_table") == COURSE.name)
    ).selectExpr(
        "target_table", "id", "is_stored", "row_count AS line_count", "first_line_id"
    )


def find_missing_values(intake_rows: DataFrame) -> DataFrame:
    """Return the required columns that are null or empty in each uploaded row."""
    violations = union_all(
        constraints.check_not_null(
            intake_rows.filter(matches_target(spec, "INSERT")), spec.required
        )
        for spec in (STUDENT, COURSE, EXAM)
    )
    return violations.select("line_id", "target_table", "column_name").distinct()


def find_length_violations(intake_rows: DataFrame) -> DataFrame:
    """Return the string columns that exceed their byte limit in each uploaded line."""
    violations = constraints.check_length(intake_rows, INTAKE_BYTE_LIMITS)
    return violations.select(
        "line_id", "column_name", "byte_length", "byte_limit"
    ).distinct()


def keyed_change_targets(tables: TableMap) -> DataFrame:
    """Return each key targeted by a pending update or delete, with its change count and affected row count."""
    intake_rows = tables["intake_rows"]
    edit_ops = ("UPDATE", "DELETE")
    keys_by_table = {
        "registration": get_submitted_changes(
            tables["register_changes"], *edit_ops
        ).select("registration_id"),
        "exam_results": tables["score_updates"]
        .dropDuplicates(["seq"])
        .select("result_id"),
        "student": get_uploaded_lines(
            intake_rows, matches_target(STUDENT, *edit_ops), ["student_id"]
        ).select("student_id"),
        "course": get_uploaded_lines(
            intake_rows, matches_target(COURSE, *edit_ops), ["course_id"]
        ).select("course_id"),
    }
    return union_all(
        count_affected_rows(tables[name], ids).select(
            lit(name).alias("table_name"), "*"
        )
        for name, ids in keys_by_table.items()
    )
