"""Eligibility checks for registration requests.

Requests are validated against the tables as they were before the run. A new registration has no results
yet, so verdicts do not depend on the order of requests within a run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rollbook.functions.labels import first_matching_label
from rollbook.operators.constraints import is_orphaned, with_error
from rollbook.operators.joins import (
    select_with_key,
    lookup_join,
    with_exists_flag,
    filter_by_keys,
    materialize_for_join,
)
from rollbook.plans.results import get_passed_courses
from rollbook.sources.tables import TableMap

ELIGIBLE = "ELIGIBLE"
ACCEPTED = "ACCEPTED"
COURSE_NOT_FOUND = "COURSE_NOT_FOUND"
PREREQUISITE_NOT_MET = "PREREQUISITE_NOT_MET"
STUDENT_NOT_FOUND = "STUDENT_NOT_FOUND"

# Error message returned to the client when a request fails the prerequisite check.
PREREQUISITE_MESSAGE = "Prerequisite not met for the course."


def get_submitted_changes(changes: DataFrame, *ops: str) -> DataFrame:
    """Filter the feed to the given operation types and deduplicate redelivered changes."""
    return changes.filter(col("op").isin(*ops)).dropDuplicates(["change_id", "op"])


def get_prerequisite_attempts(
    requests: DataFrame,
    course: DataFrame,
    registration: DataFrame,
    found: str | None = None,
) -> DataFrame:
    """Return each requesting student's registrations for the prerequisite of the requested course.

    If ``found`` is set, return all registrations and flag the matches in a column of that name.
    """
    with_prerequisite = requests.join(
        select_with_key(course, "course_id", "prerequisite_course_id").dropna(),
        "course_id",
    )
    return filter_by_keys(
        registration,
        with_prerequisite.selectExpr(
            "student_id", "prerequisite_course_id AS course_id"
        ),
        found,
    )


def get_feed_attempts(tables: TableMap, found: str | None = None) -> DataFrame:
    """Apply ``get_prerequisite_attempts`` to the insert requests in the feed."""
    requests = tables["register_changes"].filter("op = 'INSERT'")
    return get_prerequisite_attempts(
        requests, tables["course"], tables["registration"], found
    )


def get_passed_prerequisites(
    tables: TableMap, attempts: DataFrame | None = None
) -> DataFrame:
    """Return the passed prerequisites for the requests in the feed, a small subset of all passed courses.

    Pass ``attempts`` to reuse a precomputed result of ``get_feed_attempts``.
    """
    if attempts is None:
        attempts = materialize_for_join(
            get_feed_attempts(tables), tables["exam_results"]
        )
    return get_passed_courses(attempts, tables["exam_results"])


def with_verdict(
    requests: DataFrame, course: DataFrame, passed_courses: DataFrame
) -> DataFrame:
    """Add ``prerequisite_course_id`` and the eligibility ``verdict``. Only the direct prerequisite is checked."""
    requests = lookup_join(
        requests,
        select_with_key(course, "course_id", "prerequisite_course_id"),
        "course_id",
        found="offered",
    )
    requests = lookup_join(
        requests,
        passed_courses.withColumnRenamed("course_id", "prerequisite_course_id"),
        ["student_id", "prerequisite_course_id"],
        found="passed",
    )
    verdict = first_matching_label(
        {
            COURSE_NOT_FOUND: ~col("offered"),
            PREREQUISITE_NOT_MET: col("prerequisite_course_id").isNotNull()
            & ~col("passed"),
        },
        otherwise=ELIGIBLE,
    )
    return requests.withColumn("verdict", verdict).drop("offered", "passed")


def get_ineligible_requests(
    changes: DataFrame, course: DataFrame, passed_courses: DataFrame
) -> DataFrame:
    """Return the insert requests in a feed that fail the prerequisite check."""
    return with_verdict(
        get_submitted_changes(changes, "INSERT"), course, passed_courses
    ).filter(col("verdict") == PREREQUISITE_NOT_MET)


def with_outcome(
    requests: DataFrame,
    student: DataFrame,
    course: DataFrame,
    passed_courses: DataFrame,
) -> DataFrame:
    """Add each request's validation ``outcome``, checking eligibility first and then the student foreign key."""
    checked_requests = with_exists_flag(
        with_verdict(requests, course, passed_courses), "student_id", student, "known"
    )
    outcome = (
        when(col("verdict") != ELIGIBLE, col("verdict"))
        .when(is_orphaned("student_id", "known"), STUDENT_NOT_FOUND)
        .otherwise(ACCEPTED)
    )
    return checked_requests.select(*requests.columns, outcome.alias("outcome"))


def with_prerequisite_error(rejected: DataFrame) -> DataFrame:
    """Add the error code and message to changes rejected for an unmet prerequisite."""
    return with_error(
        rejected, col("outcome") == PREREQUISITE_NOT_MET, PREREQUISITE_MESSAGE
    )
