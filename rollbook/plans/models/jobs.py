"""Model training and optimization jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.clock import timestamp_literal
from rollbook.plans.models import difficulty, prediction, recommendation, timetable
from rollbook.sources.tables import open_tables


def course_difficulty(
    spark: SparkSession, input_dir: str, penalty: float = 10.0, tolerance: float = 1e-6
) -> DataFrame:
    """Estimate each course's mean score for an average student, adjusting for student ability."""
    tables = open_tables(spark, input_dir)
    return difficulty.course_difficulty(
        tables["exam_results"], tables["registration"], penalty, tolerance
    )


def predict_failure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict failure probability from earlier results, holding out each student's latest course for testing."""
    tables = open_tables(spark, input_dir)
    return prediction.predict_failure(tables["registration"], tables["exam_results"])


def predict_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict scores from earlier results, holding out each student's latest course for testing."""
    tables = open_tables(spark, input_dir)
    return prediction.predict_score(tables["registration"], tables["exam_results"])


def recommend_courses(
    spark: SparkSession, input_dir: str, count: int = 5, hold_out: bool = True
) -> DataFrame:
    """Recommend the courses each student is likely to take next, based on enrolment history.

    By default, each student's latest course is held out for evaluation. With ``hold_out`` disabled,
    the model trains on all enrolments and recommends future courses.
    """
    tables = open_tables(spark, input_dir)
    return recommendation.recommend(
        tables["registration"], tables["course"], count, hold_out
    )


def plan_exam_timetable(
    spark: SparkSession,
    input_dir: str,
    tolerance: float = 0.02,
    patience: int = 5,
    not_before: datetime | None = None,
) -> DataFrame:
    """Propose exam dates that reduce the number of students with two exams on the same day.

    Returns every exam with a proposed date in its own exam period, and the number of its students with a
    same-day clash before and after rescheduling. A period's search stops once ``patience`` consecutive iterations
    have reduced its clashes by a fraction of at most ``tolerance``. Exams earlier than ``not_before`` are excluded.
    """
    tables = open_tables(spark, input_dir)
    exam = (
        tables["exam"].filter(col("exam_date") >= timestamp_literal(not_before))
        if not_before
        else tables["exam"]
    )
    stopping_criteria = timetable.StoppingCriteria(tolerance, patience)
    return timetable.plan_timetable(
        exam, tables["registration"], tables["course"], stopping_criteria
    )
