"""University-wide and per-student exam schedules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from rollbook.functions.clock import timestamp_literal
from rollbook.functions.text import format_date
from rollbook.operators.joins import select_with_key, lookup_join, filter_by_keys
from rollbook.operators.sizing import with_shuffle_hash_hint, estimate_partition_count
from rollbook.plans.reports import layout
from rollbook.plans.results import ENROLMENT_KEY, get_distinct_enrolments
from rollbook.sources.scratch import materialize_with_metrics


def build_schedule(exam: DataFrame, course: DataFrame) -> DataFrame:
    """Return exams keyed by ``exam_id`` with their ``course_name``, dropping those with no matching course."""
    course_names = course.selectExpr("id AS course_id", "name AS course_name")
    return exam.withColumnRenamed("id", "exam_id").join(course_names, "course_id")


def format_schedule(exam: DataFrame, course: DataFrame) -> DataFrame:
    """Format the schedule as text, or a notice if it is empty. Detail lines retain ``exam_date`` and ``exam_id``."""
    schedule = build_schedule(exam, course)
    header = schedule.agg(*_build_header_columns(count("*") > 0))
    return schedule.select(
        *_build_detail_columns(), "exam_date", "exam_id"
    ).unionByName(header, allowMissingColumns=True)


def format_student_schedules(
    student: DataFrame,
    registration: DataFrame,
    exam: DataFrame,
    course: DataFrame,
    start: datetime,
) -> DataFrame:
    """Format each student's exams at or after ``start``, using the same layout as ``format_schedule``."""
    student_ids = select_with_key(student, "student_id")
    upcoming_exams = build_schedule(
        exam.filter(col("exam_date") >= timestamp_literal(start)), course
    )
    enrolments = get_distinct_enrolments(
        lookup_join(
            filter_by_keys(registration, upcoming_exams.select("course_id")),
            student_ids,
            "student_id",
            "left_semi",
        )
    )
    details = enrolments.join(
        upcoming_exams.select(
            "course_id", *_build_detail_columns(), "exam_date", "exam_id"
        ),
        "course_id",
    )
    headers = student_ids.join(
        enrolments.groupBy("student_id").count(), "student_id", "left"
    ).select("student_id", *_build_header_columns(col("count").isNotNull()))
    return details.drop("course_id").unionByName(headers, allowMissingColumns=True)


def find_clashes(registration: DataFrame, exam: DataFrame) -> DataFrame:
    """Find days on which a student has exams in multiple courses, using aggregation instead of a self-join.

    Each distinct start time in a day maps to one bit of a bitmask. A student has simultaneous exams if they have
    more (course, start time) pairs that day than set bits.
    """
    exam_times, metrics = materialize_with_metrics(
        _encode_exam_times(exam),
        last_word=F.max("word"),
        per_course=count("*") / greatest(approx_count_distinct("course_id"), lit(1)),
    )
    daily_counts = (
        get_distinct_enrolments(
            registration.repartition(
                estimate_partition_count(registration), *ENROLMENT_KEY
            )
        )
        .join(with_shuffle_hash_hint(exam_times), "course_id")
        # A student's rows for a day are scattered before the shuffle, so map-side aggregation would only waste memory.
        .repartition(
            estimate_partition_count(registration, growth=metrics["per_course"]),
            "student_id",
            "exam_day",
        )
        .groupBy("student_id", "exam_day", "word")
        .agg(
            count_if("opens_day").alias("course_count"),
            F.sum("exams").alias("exam_count"),
            (count("*") > bit_count(bit_or("bit"))).alias("same_time"),
        )
        .drop("word")
    )
    if metrics["last_word"]:
        # A day with more than 64 start times has one row per 64-bit word, so merge those rows.
        daily_counts = daily_counts.groupBy("student_id", "exam_day").agg(
            F.sum("course_count").alias("course_count"),
            F.sum("exam_count").alias("exam_count"),
            bool_or("same_time").alias("same_time"),
        )
    return daily_counts.filter("course_count > 1")


def _encode_exam_times(exam: DataFrame) -> DataFrame:
    """Count ``exams`` per course and start time, encoding the time as a ``bit`` in a 64-bit ``word``.

    ``opens_day`` flags each course's earliest start time of the day.
    """
    exam_day = col("exam_date").cast("date")
    slot_index = (
        row_number().over(Window.partitionBy(exam_day).orderBy("exam_date")) - 1
    )
    time_slots = exam.select("exam_date").distinct().withColumn("index", slot_index)
    return lookup_join(
        exam.groupBy("course_id", "exam_date").count(), time_slots, "exam_date"
    ).select(
        "course_id",
        exam_day.alias("exam_day"),
        col("count").alias("exams"),
        (
            col("index")
            == F.min("index").over(Window.partitionBy("course_id", exam_day))
        ).alias("opens_day"),
        expr("int(index DIV 64) AS word"),
        expr("shiftleft(1L, index % 64) AS bit"),
    )


def _build_header_columns(has_exams: Column) -> list[Column]:
    line = when(has_exams, layout.SCHEDULE_HEADING).otherwise(layout.NO_EXAMS)
    return [lit(layout.HEADER).alias("section"), line.alias("line")]


def _build_detail_columns() -> list[Column]:
    return layout.format_report_line(
        layout.DETAILS, layout.EXAM_LINE, day=format_date(col("exam_date"))
    )
