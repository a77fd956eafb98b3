"""Load new rows. Each load appends valid lines to its target table and quarantines the rest with their raw values."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    when,
)

from rollbook.functions.clock import timestamp_literal_seconds
from rollbook.functions.labels import first_matching_label
from rollbook.functions.text import empty_as_null, parse_date, parse_whole_number
from rollbook.operators.constraints import (
    any_missing,
    any_too_long,
    check_primary_key,
    is_orphaned,
)
from rollbook.operators.joins import (
    select_with_key,
    lookup_join,
    with_exists_flag,
    filter_by_keys,
)
from rollbook.operators.ordering import assign_ids, next_id
from rollbook.plans.intake import lines
from rollbook.plans.intake.lines import is_accepted, matches_target, get_uploaded_lines
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.schemas import (
    COURSE,
    EXAM,
    EXAM_RESULTS,
    STUDENT,
    STUDENT_WARNING,
    TableSpec,
)
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import TableMap


def load_students(tables: TableMap) -> Outputs:
    """Validate and load students, generating ids for accepted lines that have none.

    An explicit id that is not already in use goes to the first valid line that supplies it.
    """
    student = tables["student"]
    value_checks = {
        lines.MISSING_VALUE: any_missing(STUDENT.required),
        lines.TOO_LONG: any_too_long(STUDENT.byte_limits),
    }
    valid_inserts = tables["intake_rows"].filter(
        matches_target(STUDENT, "INSERT") & first_matching_label(value_checks).isNull()
    )
    first_line_per_new_id = (
        valid_inserts.groupBy("student_id")
        .agg(F.min("line_id").alias("line_id"))
        .join(select_with_key(student, "student_id"), "student_id", "left_anti")
        .select("line_id")
    )
    inserts = _get_insert_lines(tables, STUDENT, "student_id", *STUDENT.required)
    is_duplicate = col("student_id").isNotNull() & ~col("granted")
    checked = lookup_join(
        inserts, first_line_per_new_id, "line_id", found="granted"
    ).select(
        *inserts.columns,
        first_matching_label(
            {**value_checks, lines.DUPLICATE_KEY: is_duplicate}, lines.ACCEPTED
        ).alias("outcome")
    )
    start_id = next_id(student.select("id").union(valid_inserts.select("student_id")))
    checked = assign_ids(
        checked, ["line_id"], start_id, only=is_accepted() & col("student_id").isNull()
    )
    checked = checked.withColumn(
        "id", when(is_accepted(), coalesce("student_id", "id"))
    )
    return {
        "student": Append(checked.filter(is_accepted()).select(STUDENT.columns)),
        "refused_students": checked.filter(~is_accepted()).drop("id"),
        "student_load_outcomes": checked.select("line_id", "outcome", "id"),
    }


def load_courses(tables: TableMap) -> Outputs:
    """Validate and load courses. Each upload is atomic, so a prerequisite may be another course in the same upload."""
    course = tables["course"]
    inserts = _get_insert_lines(tables, COURSE, "course_id", *COURSE.columns[1:])
    key_conflicts = check_primary_key(inserts.selectExpr("course_id AS id"), course)
    uploaded_courses = inserts.selectExpr(
        "load_id", "course_id AS prerequisite_course_id"
    ).distinct()

    checked = with_exists_flag(inserts, "course_id", key_conflicts, "contested")
    checked = with_exists_flag(
        checked, "professor_id", tables["professor"], "professor_known"
    )
    checked = with_exists_flag(
        checked, "prerequisite_course_id", course, "prerequisite_stored"
    )
    checked = lookup_join(
        checked,
        uploaded_courses,
        ["load_id", "prerequisite_course_id"],
        found="prerequisite_uploaded",
    )
    error_code = first_matching_label(
        {
            lines.MISSING_VALUE: any_missing(("course_id", *COURSE.required)),
            lines.TOO_LONG: any_too_long(COURSE.byte_limits),
            lines.DUPLICATE_KEY: col("contested"),
            lines.PROFESSOR_NOT_FOUND: is_orphaned("professor_id", "professor_known"),
            lines.PREREQUISITE_NOT_FOUND: is_orphaned(
                "prerequisite_course_id", "prerequisite_stored"
            )
            & ~col("prerequisite_uploaded"),
        }
    )
    checked = materialize(checked.select(*inserts.columns, error_code.alias("defect")))

    failed_loads = checked.filter("defect IS NOT NULL").select("load_id").distinct()
    checked = lookup_join(checked, failed_loads, "load_id", found="failed").withColumn(
        "committed", ~col("failed")
    )
    return {
        "course": Append(
            checked.filter("committed")
            .withColumnRenamed("course_id", "id")
            .select(COURSE.columns)
        ),
        "refused_courses": checked.filter("failed").select(*inserts.columns, "defect"),
        "course_load_outcomes": checked.select(
            "line_id", "load_id", "course_id", "defect", "committed"
        ),
    }


def load_exams(tables: TableMap) -> Outputs:
    """Validate and load exams, parsing their dates from strings."""
    inserts = _get_insert_lines(tables, EXAM, *EXAM.columns[1:])
    exam_date = parse_date(col("exam_date"))
    outcome = first_matching_label(
        {
            lines.MISSING_VALUE: any_missing(EXAM.required),
            lines.BAD_DATE: exam_date.isNull(),
            lines.TOO_LONG: any_too_long(EXAM.byte_limits),
            lines.COURSE_NOT_FOUND: is_orphaned("course_id", "known"),
        },
        otherwise=lines.ACCEPTED,
    )
    checked = with_exists_flag(inserts, "course_id", tables["course"], "known").select(
        *inserts.columns, outcome.alias("outcome")
    )
    checked = assign_ids(
        checked, ["line_id"], next_id(tables["exam"]), only=is_accepted()
    )
    parsed = checked.withColumn("exam_date", exam_date)
    return {
        "exam": Append(parsed.filter(is_accepted()).select(EXAM.columns)),
        "refused_exams": checked.filter(~is_accepted()).drop("id"),
        "exam_load_outcomes": parsed.select("line_id", "exam_date", "outcome", "id"),
    }


def load_exam_results(tables: TableMap) -> Outputs:
    """Explode mark sheets into one row per result, then validate and load them.

    Each line is a mark sheet with parallel ``scores`` and ``statuses`` arrays. Scores are parsed from strings.
    """
    mark_sheets = _get_insert_lines(
        tables, EXAM_RESULTS, "registration_id", "scores", "statuses"
    )
    score_status_pairs = arrays_zip(
        *(coalesce(name, array()).alias(name) for name in ("scores", "statuses"))
    )
    referenced_registrations = filter_by_keys(
        tables["registration"],
        tables["intake_rows"].selectExpr("registration_id AS id"),
    )
    marks = (
        with_exists_flag(
            mark_sheets, "registration_id", referenced_registrations, "known"
        )
        .select(
            "line_id",
            "load_id",
            "registration_id",
            "known",
            posexplode(score_status_pairs),
        )
        .withColumns(
            {
                "list_position": col("pos") + 1,
                "score_text": col("col.scores"),
                "score": parse_whole_number(col("col.scores")),
                "status": empty_as_null(col("col.statuses")),
            }
        )
    )
    outcome = first_matching_label(
        {
            lines.BAD_NUMBER: (col("score_text") != "") & col("score").isNull(),
            lines.TOO_LONG: any_too_long(EXAM_RESULTS.byte_limits),
            lines.REGISTRATION_NOT_FOUND: is_orphaned("registration_id", "known"),
        },
        otherwise=lines.ACCEPTED,
    )
    checked = marks.withColumn("outcome", outcome).drop("known", "pos", "col")
    checked = assign_ids(
        checked,
        ["line_id", "list_position"],
        next_id(tables["exam_results"]),
        only=is_accepted(),
    )
    ungraded = checked.filter(is_accepted()).withColumn(
        "grade", lit(None).cast("string")
    )
    return {
        "exam_results": Append(ungraded.select(EXAM_RESULTS.columns)),
        "refused_marks": checked.filter(~is_accepted()).drop("id", "score"),
        "result_load_outcomes": checked.select(
            "line_id", "list_position", "score", "status", "outcome", "id"
        ),
    }


def load_warnings(tables: TableMap, run_time: datetime) -> Outputs:
    """Validate and load warnings, timestamped with ``run_time``. Appended rows keep their source ``line_id``."""
    inserts = _get_insert_lines(tables, STUDENT_WARNING, "student_id", "warning_reason")
    outcome = first_matching_label(
        {
            lines.TOO_LONG: any_too_long(STUDENT_WARNING.byte_limits),
            lines.STUDENT_NOT_FOUND: is_orphaned("student_id", "known"),
        },
        otherwise=lines.ACCEPTED,
    )
    checked = with_exists_flag(
        inserts, "student_id", tables["student"], "known"
    ).select(*inserts.columns, outcome.alias("outcome"))
    checked = assign_ids(
        checked, ["line_id"], next_id(tables["student_warning"]), only=is_accepted()
    )
    warnings = checked.filter(is_accepted()).select(
        "line_id",
        "id",
        "student_id",
        empty_as_null(col("warning_reason")).alias("warning_reason"),
        timestamp_literal_seconds(run_time).alias("warning_date"),
    )
    return {
        "student_warning": Append(warnings),
        "refused_warnings": checked.filter(~is_accepted()).drop("id"),
    }


def _get_insert_lines(tables: TableMap, spec: TableSpec, *columns: str) -> DataFrame:
    return get_uploaded_lines(
        tables["intake_rows"], matches_target(spec, "INSERT"), columns
    )
