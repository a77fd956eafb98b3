"""Shared transformations for exam results.

A result references a registration, not an exam. A registration may have any number of results, and
a student may register for the same course more than once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from rollbook.functions.grades import is_pass
from rollbook.operators.joins import select_with_key
from rollbook.operators.sizing import with_shuffle_hash_hint

ENROLMENT_KEY = ["student_id", "course_id"]


def join_results_to_registrations(
    exam_results: DataFrame, registration: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``student_id`` and ``course_id`` to each result, dropping results with no matching registration.

    ``num_partitions`` overrides the session's shuffle partition count for the join.
    """
    registration_keys = select_with_key(registration, "registration_id", *ENROLMENT_KEY)
    if num_partitions:
        exam_results = exam_results.repartition(num_partitions, "registration_id")
        registration_keys = with_shuffle_hash_hint(
            registration_keys.repartition(num_partitions, "registration_id"),
            num_partitions,
        )
    return exam_results.join(registration_keys, "registration_id")


def filter_complete_registrations(registration: DataFrame) -> DataFrame:
    """Return registrations where both ``student_id`` and ``course_id`` are non-null."""
    return registration.filter("student_id IS NOT NULL AND course_id IS NOT NULL")


def get_distinct_enrolments(registration: DataFrame) -> DataFrame:
    """Return the distinct (student, course) pairs, excluding null keys."""
    return filter_complete_registrations(registration).select(ENROLMENT_KEY).distinct()


def get_passed_courses(registration: DataFrame, exam_results: DataFrame) -> DataFrame:
    """Return the distinct (student, course) pairs with at least one passing result."""
    return get_distinct_enrolments(
        join_results_to_registrations(exam_results.filter(is_pass()), registration)
    )


def with_result_summary(
    registration: DataFrame, exam_results: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add ``result_count``, ``best_score`` and a ``passed`` flag to every registration.

    ``num_partitions`` overrides the session's shuffle partition count for the aggregation and join.
    """
    if num_partitions:
        registration = registration.repartition(num_partitions, "id")
        exam_results = exam_results.repartition(num_partitions, "registration_id")
    summary = (
        exam_results.filter("registration_id IS NOT NULL")
        .groupBy(col("registration_id").alias("id"))
        .agg(
            count("*").alias("result_count"),
            F.max("score").alias("best_score"),
            bool_or(is_pass()).alias("passed"),
        )
    )
    joined = registration.join(
        with_shuffle_hash_hint(summary, num_partitions) if num_partitions else summary,
        "id",
        "left",
    )
    return joined.fillna({"result_count": 0, "passed": False})
