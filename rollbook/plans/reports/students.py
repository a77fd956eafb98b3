"""Student transcripts and credit reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from rollbook.functions.grades import letter_grade
from rollbook.operators.joins import select_with_key
from rollbook.operators.sizing import with_shuffle_hash_hint, estimate_partition_count
from rollbook.plans.results import (
    ENROLMENT_KEY,
    filter_complete_registrations,
    get_passed_courses,
    with_result_summary,
)


def build_transcripts(
    student: DataFrame,
    course: DataFrame,
    registration: DataFrame,
    exam_results: DataFrame,
) -> DataFrame:
    """Aggregate all attempts into one row per student and course. The letter grade is null if there is no score."""
    num_partitions = estimate_partition_count(student, registration, exam_results)
    enrolment_summary = (
        with_result_summary(
            filter_complete_registrations(registration), exam_results, num_partitions
        )
        # Retakes are rare, so map-side aggregation gains nothing. The aggregation and the next join share one shuffle.
        .repartition(num_partitions, "student_id")
        .groupBy(ENROLMENT_KEY)
        .agg(
            count("*").alias("attempt_count"),
            F.sum("result_count").alias("result_count"),
            F.max("best_score").alias("best_score"),
            bool_or("passed").alias("passed"),
        )
    )
    return (
        enrolment_summary.join(
            with_shuffle_hash_hint(
                select_with_key(student, "student_id").repartition(
                    num_partitions, "student_id"
                ),
                num_partitions,
            ),
            "student_id",
        )
        .join(
            with_shuffle_hash_hint(
                select_with_key(course, "course_id", "name", "credit_hours")
            ),
            "course_id",
        )
        .select(
            *ENROLMENT_KEY,
            col("name").alias("course_name"),
            "credit_hours",
            "attempt_count",
            "result_count",
            "best_score",
            letter_grade(col("best_score"), null_grade=None).alias("grade"),
            "passed",
        )
    )


def reconcile_credits(
    student: DataFrame,
    course: DataFrame,
    registration: DataFrame,
    exam_results: DataFrame,
) -> DataFrame:
    """Compare each student's recorded credits with the total credit hours of their distinct passed courses."""
    earned_credits = (
        get_passed_courses(registration, exam_results)
        .join(select_with_key(course, "course_id", "credit_hours"), "course_id")
        .groupBy("student_id")
        .agg(
            count("*").alias("passed_courses"),
            F.sum("credit_hours").alias("earned_credits"),
        )
    )
    return (
        select_with_key(student, "student_id", "total_credits")
        .join(earned_credits, "student_id", "left")
        .fillna(0, ["passed_courses", "earned_credits"])
        .withColumn("difference", col("total_credits") - col("earned_credits"))
    )
