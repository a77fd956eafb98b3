"""Jobs that compute approximate aggregates in a single pass, with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.estimates import sketches
from rollbook.sources.tables import open_tables


def approx_students_per_course(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct students in each course."""
    return sketches.estimate_students_per_course(
        open_tables(spark, input_dir)["registration"]
    )


def approx_weekly_active_students(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of distinct students submitting registration changes per day and per trailing week."""
    return sketches.estimate_active_students(
        open_tables(spark, input_dir)["register_changes"]
    )


def approx_score_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile scores for each course."""
    tables = open_tables(spark, input_dir)
    return sketches.estimate_score_quantiles(
        tables["exam_results"], tables["registration"]
    )


def approx_busiest_courses(
    spark: SparkSession, input_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find courses whose estimated share of all registration requests is at least ``min_share``."""
    return sketches.estimate_busiest_courses(
        open_tables(spark, input_dir)["register_changes"], min_share
    )
