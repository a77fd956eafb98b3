"""Data quality checks for the stored tables. Sequential exports and manual edits can leave them inconsistent."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    min_by,
    struct,
)

from rollbook.functions.grades import PASS_MARK, is_fail, is_pass, letter_grade
from rollbook.functions.labels import explode_matching_labels, first_matching_label
from rollbook.functions.text import empty_as_null
from rollbook.operators.changes import union_all
from rollbook.operators.constraints import any_too_long, check_foreign_key, is_missing
from rollbook.operators.joins import select_with_key, lookup_join
from rollbook.plans.registration.gate import get_prerequisite_attempts
from rollbook.plans.results import (
    ENROLMENT_KEY,
    filter_complete_registrations,
    with_result_summary,
)
from rollbook.plans.standing.sanctions import (
    SUSPENDED,
    WARNINGS_TO_SUSPEND,
    with_warning_count,
)
from rollbook.sources.schemas import STORED_TABLES, TableSpec
from rollbook.sources.tables import TableMap


def find_orphaned_keys(tables: TableMap) -> DataFrame:
    """Return the foreign key values that have no parent row, across all stored tables."""
    return union_all(
        check_foreign_key(tables[spec.name], column, tables[parent]).select(
            lit(spec.name).alias("child_table"),
            lit(column).alias("column_name"),
            col("id").alias("row_id"),
            lit(parent).alias("parent_table"),
            col(column).alias("missing_id"),
        )
        for spec in STORED_TABLES
        for column, parent in spec.foreign_keys.items()
    )


def constraint_summary(tables: TableMap) -> DataFrame:
    """Return the number of violating rows for every constraint declared on the stored tables."""
    return union_all(
        counts for spec in STORED_TABLES for counts in _count_violations(tables, spec)
    )


def find_duplicate_registrations(
    registration: DataFrame, exam_results: DataFrame
) -> DataFrame:
    """Return duplicated student-course pairs. Any row after the first is removable if it has no results."""
    has_no_results = col("result_count") == 0
    return (
        with_result_summary(filter_complete_registrations(registration), exam_results)
        .groupBy(ENROLMENT_KEY)
        .agg(
            F.count("*").alias("registration_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (count_if(has_no_results) - min_by(has_no_results, "id").cast("int")).alias(
                "removable_count"
            ),
        )
        .filter("registration_count > 1")
    )


def prerequisite_violations(
    registration: DataFrame, course: DataFrame, exam_results: DataFrame
) -> DataFrame:
    """Return the registrations whose student has not passed the prerequisite, with a reason code."""
    attempts = (
        with_result_summary(
            get_prerequisite_attempts(registration, course, registration), exam_results
        )
        .groupBy("student_id", col("course_id").alias("prerequisite_course_id"))
        .agg(
            F.sum("result_count").alias("result_count"),
            bool_or("passed").alias("passed"),
        )
    )
    with_prerequisite = registration.join(
        select_with_key(course, "course_id", "prerequisite_course_id").dropna(),
        "course_id",
    )
    reason = first_matching_label(
        {
            "NEVER_REGISTERED": col("result_count").isNull(),
            "NO_RESULT": col("result_count") == 0,
        },
        otherwise="NOT_PASSED",
    )
    return (
        lookup_join(
            with_prerequisite, attempts, ["student_id", "prerequisite_course_id"]
        )
        .filter("passed IS NOT TRUE")
        .select(
            col("id").alias("registration_id"),
            *ENROLMENT_KEY,
            "prerequisite_course_id",
            reason.alias("reason"),
        )
    )


def result_conflicts(exam_results: DataFrame) -> DataFrame:
    """Return one row per inconsistency between a result's score and its manually entered grade and status."""
    score = col("score")
    finding = explode_matching_labels(
        {
            "NO_SCORE": score.isNull(),
            "STALE_GRADE": empty_as_null(col("grade"))
            != letter_grade(score, null_grade=None),
            "LOW_PASS": is_pass() & (score < PASS_MARK),
            "HIGH_FAIL": is_fail() & (score >= PASS_MARK),
            "OTHER_STATUS": ~is_pass() & ~is_fail(),
        }
    )
    return exam_results.select(col("id").alias("result_id"), finding.alias("finding"))


def find_standing_conflicts(
    student: DataFrame, student_warning: DataFrame
) -> DataFrame:
    """Return the students whose suspension status is misspelled or inconsistent with their warning count."""
    status = col("academic_status")
    should_suspend = col("warning_count") >= WARNINGS_TO_SUSPEND
    finding = first_matching_label(
        {
            "MISSPELLED_STATUS": (status != SUSPENDED)
            & status.rlike(rf"(?i)\A *{SUSPENDED} *\z"),
            "NOT_YET_SUSPENDED": (status != SUSPENDED) & should_suspend,
            "TOO_FEW_WARNINGS": (status == SUSPENDED) & ~should_suspend,
        }
    )
    return (
        with_warning_count(student, student_warning)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
    )


def _count_violations(tables: TableMap, spec: TableSpec) -> Iterator[DataFrame]:
    def build_metric(constraint: str, column: str, count: Column) -> Column:
        labels = {
            "table_name": spec.name,
            "constraint_type": constraint,
            "column_name": column,
        }
        return struct(
            *(lit(value).alias(name) for name, value in labels.items()),
            count.alias("violation_count"),
        )

    def aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
        return df.agg(array(*metrics).alias("lines")).select(inline("lines"))

    table = tables[spec.name]
    yield aggregate_metrics(
        table,
        build_metric("PRIMARY_KEY", "id", F.count("*") - count_distinct("id")),
        *(
            build_metric("NOT_NULL", column, count_if(is_missing(column)))
            for column in spec.required
        ),
        *(
            build_metric("MAX_LENGTH", column, count_if(any_too_long({column: limit})))
            for column, limit in spec.byte_limits.items()
        ),
    )
    for column, parent in spec.foreign_keys.items():
        yield aggregate_metrics(
            check_foreign_key(table, column, tables[parent]),
            build_metric("FOREIGN_KEY", column, F.count("*")),
        )
