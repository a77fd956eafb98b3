"""Update and delete existing rows by key. An intake line that matches no row is a no-op, not an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    greatest,
    max_by,
    when,
)

from rollbook.functions.labels import any_of, first_matching_label
from rollbook.operators.changes import delete_rows, insert_rows, update_rows
from rollbook.operators.constraints import (
    any_too_long,
    check_delete_restrict,
    is_orphaned,
    is_missing,
)
from rollbook.operators.joins import select_with_key, lookup_join, with_exists_flag
from rollbook.operators.ordering import OrderedGroups, RunningAggregate
from rollbook.plans.intake import lines
from rollbook.plans.intake.lines import is_accepted, matches_target, get_uploaded_lines
from rollbook.sources.publishing import Outputs
from rollbook.sources.schemas import COURSE, STUDENT, TableSpec
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import TableMap

DELETED, REFUSED = "DELETED", "REFUSED"


def update_courses(tables: TableMap) -> Outputs:
    """Apply partial updates to courses, taking each column from the latest valid line that sets it.

    ``applied_lines`` in the updated table counts the lines applied to each course.
    """
    course = tables["course"]
    value_columns = COURSE.columns[1:]
    updates = get_uploaded_lines(
        tables["intake_rows"],
        matches_target(COURSE, "UPDATE"),
        ["op", "course_id", *value_columns, "set_columns"],
    )
    checked = updates.filter(any_of(map(_writes_column, value_columns))).join(
        select_with_key(course, "course_id"), "course_id", "left_semi"
    )
    checked = with_exists_flag(
        checked, "prerequisite_course_id", course, "prerequisite_known"
    )
    checked = with_exists_flag(
        checked, "professor_id", tables["professor"], "professor_known"
    )
    outcome = first_matching_label(
        {
            **_build_value_checks(COURSE),
            lines.PREREQUISITE_NOT_FOUND: _writes_column("prerequisite_course_id")
            & is_orphaned("prerequisite_course_id", "prerequisite_known"),
            lines.PROFESSOR_NOT_FOUND: _writes_column("professor_id")
            & is_orphaned("professor_id", "professor_known"),
        },
        otherwise=lines.ACCEPTED,
    )
    checked = materialize(checked.select(*updates.columns, outcome.alias("outcome")))
    net_changes = (
        checked.filter(is_accepted())
        .groupBy(col("course_id").alias("id"))
        .agg(*_build_last_value_aggs(COURSE), count("*").alias("applied_lines"))
    )
    return {
        "course": update_rows(course, net_changes).fillna({"applied_lines": 0}),
        "refused_course_updates": checked.filter(~is_accepted()),
    }


def delete_courses(tables: TableMap) -> Outputs:
    """Delete courses with ON DELETE RESTRICT semantics.

    Deletes never cascade, and a course deleted in the same run still blocks deletion of its prerequisite.
    """
    course = tables["course"]
    requested_ids = (
        tables["intake_rows"]
        .filter(matches_target(COURSE, "DELETE"))
        .select("course_id")
        .dropna()
        .distinct()
    )
    child_keys = {
        "registration_count": tables["registration"].select("course_id"),
        "exam_count": tables["exam"].select("course_id"),
        "dependent_count": course.filter("prerequisite_course_id <> id").select(
            "prerequisite_course_id"
        ),
    }
    outcome = first_matching_label(
        {lines.NOT_FOUND: ~col("stored"), REFUSED: col("restricted")}, otherwise=DELETED
    )
    checked = with_exists_flag(
        check_delete_restrict(requested_ids, "course_id", child_keys),
        "course_id",
        course,
        "stored",
    )
    checked = materialize(
        checked.select("course_id", *child_keys, outcome.alias("outcome"))
    )
    return {
        "course": delete_rows(
            course, checked.filter(col("outcome") == DELETED).select("course_id")
        ),
        "course_delete_outcomes": checked,
    }


def merge_students(tables: TableMap) -> Outputs:
    """Merge student changes as if applied in line order, without replaying a student's lines sequentially in a task."""
    checked = materialize(_validate_student_lines(tables))
    # An accepted insert sets every column, so it supersedes all earlier changes.
    net_changes = (
        checked.filter(is_accepted())
        .groupBy(col("student_id").alias("id"), "stored")
        .agg(
            *_build_last_value_aggs(STUDENT),
            max_by(col("op") == "DELETE", "line_id").alias("removed"),
        )
    )
    student = update_rows(
        tables["student"], net_changes.filter("stored").drop("stored")
    )
    student = student.filter("removed IS NOT TRUE").drop("removed")
    return {
        "student": insert_rows(
            student, net_changes.filter("NOT stored AND NOT removed")
        ),
        "refused_student_lines": checked.filter(
            ~col("outcome").isin(lines.ACCEPTED, lines.NOT_FOUND)
        ).drop("stored"),
    }


def _validate_student_lines(tables: TableMap) -> DataFrame:
    """Return each line with its ``outcome`` and a ``stored`` flag for whether the student existed before the run.

    Regardless of earlier state, a student exists after a valid insert and does not exist after an allowed delete.
    The latest such operation before a line therefore determines whether the student exists at that point.
    """
    is_student_change = (
        matches_target(STUDENT, "INSERT", "UPDATE", "DELETE")
        & col("student_id").isNotNull()
    )
    intake_rows = tables["intake_rows"].filter(is_student_change)
    changes = get_uploaded_lines(
        intake_rows,
        is_student_change,
        ["op", "student_id", *STUDENT.required, "set_columns"],
    )
    is_insert = col("op") == "INSERT"
    is_delete = col("op") == "DELETE"
    child_keys = {
        name: tables[name].select("student_id")
        for name in ("registration", "student_warning")
    }
    delete_checks = check_delete_restrict(
        intake_rows.filter(is_delete).select("student_id").distinct(),
        "student_id",
        child_keys,
    )

    checked = lookup_join(
        changes,
        delete_checks.filter("restricted").select("student_id"),
        "student_id",
        found="in_use",
    )
    checked = with_exists_flag(checked, "student_id", tables["student"], "stored")
    value_checks = _build_value_checks(STUDENT)
    checked = OrderedGroups(intake_rows, ["student_id"], "line_id").with_running(
        checked,
        last_insert=RunningAggregate(
            F.max,
            when(
                is_insert & first_matching_label(value_checks).isNull(), col("line_id")
            ),
        ),
        last_delete=RunningAggregate(
            F.max, when(is_delete & ~col("in_use"), col("line_id"))
        ),
    )
    latest_line_id = greatest("last_insert", "last_delete")
    student_exists = when(latest_line_id.isNull(), col("stored")).otherwise(
        latest_line_id.eqNullSafe(col("last_insert"))
    )
    outcome = first_matching_label(
        {
            lines.NOT_FOUND: ~is_insert & ~student_exists,
            **value_checks,
            lines.DUPLICATE_KEY: is_insert & student_exists,
            lines.STILL_IN_USE: is_delete & col("in_use"),
        },
        otherwise=lines.ACCEPTED,
    )
    return checked.select(*changes.columns, "stored", outcome.alias("outcome"))


def _writes_column(column: str) -> Column:
    """Return whether a line writes ``column``. Inserts write all columns; updates write those in ``set_columns``."""
    return any_of(
        [
            col("op") == "INSERT",
            (col("op") == "UPDATE") & array_contains("set_columns", column),
        ]
    )


def _build_value_checks(spec: TableSpec) -> dict[str, Column]:
    """Build required-value and length violation conditions for the columns a line writes, keyed by outcome code."""
    return {
        lines.MISSING_VALUE: any_of(
            _writes_column(column) & is_missing(column) for column in spec.required
        ),
        lines.TOO_LONG: any_of(
            _writes_column(column) & any_too_long({column: limit})
            for column, limit in spec.byte_limits.items()
        ),
    }


def _build_last_value_aggs(spec: TableSpec) -> list[Column]:
    """Build last-write-wins aggregates that reduce each key's lines to a single change for ``update_rows``."""
    aggregates = []
    for column in spec.columns[1:]:
        aggregates.append(
            max_by(column, when(_writes_column(column), col("line_id"))).alias(column)
        )
        aggregates.append(bool_or(_writes_column(column)).alias(f"set_{column}"))
    return aggregates
