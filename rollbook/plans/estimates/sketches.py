"""Approximate distinct counts, quantiles and frequent items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from rollbook.plans.registration.gate import get_submitted_changes
from rollbook.plans.results import join_results_to_registrations

# Theta sketches are exact up to 2 ** 14 distinct values and have a standard error of 0.8% above that. Unlike
# hll_sketch_agg, they produce estimates that do not depend on row order.
THETA_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

WEEK_DAYS = 7


def estimate_students_per_course(registration: DataFrame) -> DataFrame:
    """Return the exact registration count and approximate distinct student count for each course."""
    return (
        registration.filter("course_id IS NOT NULL")
        .groupBy("course_id")
        .agg(
            count("*").alias("registration_count"),
            theta_sketch_estimate(theta_sketch_agg("student_id", THETA_BITS)).alias(
                "student_estimate"
            ),
        )
    )


def estimate_active_students(changes: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct student counts for each day with changes.

    Weekly sketches are merged from daily sketches, so the change feed is scanned only once.
    """
    daily_sketches = (
        changes.filter("change_ts IS NOT NULL AND student_id IS NOT NULL")
        .groupBy(col("change_ts").cast("date").alias("day"))
        .agg(theta_sketch_agg("student_id", THETA_BITS).alias("students"))
    )
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .groupBy(date_add("day", "age").alias("change_day"))
        .agg(
            F.max(when(col("age") == 0, theta_sketch_estimate("students"))).alias(
                "day_estimate"
            ),
            theta_sketch_estimate(theta_union_agg("students", THETA_BITS)).alias(
                "week_estimate"
            ),
        )
        .filter("day_estimate IS NOT NULL")
    )


def estimate_score_quantiles(
    exam_results: DataFrame, registration: DataFrame
) -> DataFrame:
    """Return the score count and approximate 10th, 50th and 90th percentile scores for each course."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        join_results_to_registrations(
            exam_results.filter("score IS NOT NULL"),
            registration.filter("course_id IS NOT NULL"),
        )
        .groupBy("course_id")
        .agg(
            count("*").alias("score_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_busiest_courses(changes: DataFrame, min_share: float) -> DataFrame:
    """Return all courses with at least ``min_share`` of registration requests, and possibly some just below it.

    A course's share is never underestimated, and is overestimated by less than ``min_share / 5``.
    """
    top_k = int(1.25 / min_share) + 1
    requests = get_submitted_changes(changes.filter("course_id IS NOT NULL"), "INSERT")
    top_courses = expr(f"approx_top_k(course_id, {top_k}, {16 * top_k})")
    return (
        requests.agg(top_courses.alias("frequent"), count("*").alias("total_requests"))
        .select(
            inline("frequent").alias("course_id", "request_estimate"), "total_requests"
        )
        .filter(col("request_estimate") / col("total_requests") >= min_share)
    )
