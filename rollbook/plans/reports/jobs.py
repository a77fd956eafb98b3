"""Reporting jobs for courses, exams and students."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.functions.text import render_template
from rollbook.operators.joins import select_with_key
from rollbook.plans.reports import courses, exams, students
from rollbook.sources.publishing import Report, Run
from rollbook.sources.tables import open_tables

# Every student takes this course, so it is the default for single-course reports.
COMPULSORY_COURSE = 3


def course_report(
    spark: SparkSession, input_dir: str, course_id: int | None = None
) -> DataFrame:
    """List exam results with their student and course IDs, optionally filtered to one course."""
    tables = open_tables(spark, input_dir)
    return courses.course_report(
        tables["exam_results"], tables["registration"], course_id
    )


def sql_course_report(
    spark: SparkSession, input_dir: str, course_id: int = COMPULSORY_COURSE
) -> DataFrame:
    """Register the SQL table function ``course_report(course_id)`` and query it for one course."""
    open_tables(spark, input_dir).create_views("exam_results", "registration")
    courses.create_course_report_function(spark)
    return spark.sql(
        "SELECT * FROM course_report(:course_id)", args={"course_id": course_id}
    )


def course_report_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count passes and fails per course, treating every non-passing result as a fail."""
    tables = open_tables(spark, input_dir)
    report = courses.course_report(tables["exam_results"], tables["registration"])
    return courses.count_passes_and_fails(
        select_with_key(tables["course"], "course_id"), report
    )


def course_report_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
    course_id: int = COMPULSORY_COURSE,
) -> DataFrame:
    """Write one course's report as text: a header, one line per result, and the pass and fail totals.

    Writes ``course_report`` and returns its lines with their sections.
    """
    run = Run(
        spark,
        "course_report_lines",
        input_dir,
        output_dir,
        run_time,
        course_id=course_id,
    )
    if not run.finished:
        report = courses.course_report(
            run.inputs["exam_results"], run.inputs["registration"], course_id
        )
        course_ids = spark.sql(
            "SELECT bigint(:course_id) AS course_id", args={"course_id": course_id}
        )
        run.publish({"course_report": courses.format_course_report(course_ids, report)})
    return run.outputs["course_report"].select("section", "line")


def all_course_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Write the text reports for all courses in a single run, ordered by course.

    Writes ``course_reports`` and returns its lines with their course IDs and sections.
    """
    run = Run(spark, "all_course_reports", input_dir, output_dir, run_time)
    if not run.finished:
        report = courses.course_report(
            run.inputs["exam_results"], run.inputs["registration"]
        )
        formatted_report = courses.format_course_report(
            select_with_key(run.inputs["course"], "course_id"), report
        )
        run.publish({"course_reports": formatted_report})
    return run.outputs["course_reports"].select("course_id", "section", "line")


def course_rankings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank students within each course by best score."""
    tables = open_tables(spark, input_dir)
    return courses.rank_students_by_course(
        tables["exam_results"], tables["registration"]
    )


def department_results_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute result, pass and distinct student counts and the mean score by professor, by department and overall."""
    tables = open_tables(spark, input_dir)
    return courses.build_department_rollup(
        tables["exam_results"],
        tables["registration"],
        tables["course"],
        tables["professor"],
    )


def exam_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all exams, including past ones, with their course names."""
    tables = open_tables(spark, input_dir)
    return exams.build_schedule(tables["exam"], tables["course"]).select(
        "course_name", "exam_date", "exam_type"
    )


def exam_schedule_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Write the exam schedule as text ordered by date, or a notice if there are no exams.

    Writes ``exam_schedule`` and returns its lines with their sections.
    """
    run = Run(spark, "exam_schedule_lines", input_dir, output_dir, run_time)
    if not run.finished:
        lines = exams.format_schedule(run.inputs["exam"], run.inputs["course"])
        run.publish(
            {"exam_schedule": Report(lines, ["section", "exam_date", "exam_id"])}
        )
    return run.outputs["exam_schedule"].select("section", "line")


def student_exam_schedules(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Write each student's schedule of exams at or after ``run_time``, or a notice if they have none.

    Writes ``student_schedules``, prefixing each line of the text output with the student ID and a tab.
    Returns the lines with their student IDs and sections.
    """
    run = Run(spark, "student_exam_schedules", input_dir, output_dir, run_time)
    if not run.finished:
        tables = run.inputs
        lines = exams.format_student_schedules(
            tables["student"],
            tables["registration"],
            tables["exam"],
            tables["course"],
            run_time,
        )
        prefixed_line = render_template("{student_id}\t{line}")
        run.publish(
            {
                "student_schedules": Report(
                    lines,
                    ["student_id", "section", "exam_date", "exam_id"],
                    prefixed_line,
                )
            }
        )
    return run.outputs["student_schedules"].select("student_id", "section", "line")


def exam_clashes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students with exams in different courses on the same day, flagging those that start at the same time."""
    tables = open_tables(spark, input_dir)
    return exams.find_clashes(tables["registration"], tables["exam"])


def student_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each student's transcript: attempts, best score, letter grade and pass status per course."""
    tables = open_tables(spark, input_dir)
    return students.build_transcripts(
        tables["student"],
        tables["course"],
        tables["registration"],
        tables["exam_results"],
    )


def credit_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each student's manually maintained credit total against the credits earned from passed courses."""
    tables = open_tables(spark, input_dir)
    return students.reconcile_credits(
        tables["student"],
        tables["course"],
        tables["registration"],
        tables["exam_results"],
    )
