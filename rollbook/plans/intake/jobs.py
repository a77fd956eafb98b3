"""Jobs that process intake lines uploaded by offices."""

from datetime import datetime
from types import EllipsisType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.plans.intake import edits, loads, matching
from rollbook.sources.publishing import Run
from rollbook.sources.tables import open_tables


def load_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Load new students, validating required values, lengths and keys and generating missing ids.

    Appends to ``student`` and quarantines rejected lines in ``refused_students``. Returns each line's outcome and id.
    """
    run = Run(spark, "load_students", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(loads.load_students(run.inputs))
    return run.outputs["student_load_outcomes"]


def load_courses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Load new courses, committing each upload atomically.

    Appends to ``course`` and quarantines failed uploads in ``refused_courses``. Returns each line's validation error,
    if any, and whether its upload was committed.
    """
    run = Run(spark, "load_courses", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(loads.load_courses(run.inputs))
    return run.outputs["course_load_outcomes"]


def load_exams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Load newly scheduled exams, whose dates must be in yyyy-MM-dd format.

    Appends to ``exam`` and quarantines rejected lines in ``refused_exams``. Returns each line's date, outcome and id.
    """
    run = Run(spark, "load_exams", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(loads.load_exams(run.inputs))
    return run.outputs["exam_load_outcomes"]


def load_exam_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Load mark sheets, pairing scores with statuses and parsing the scores as integers.

    Appends ungraded rows to ``exam_results`` and quarantines rejected marks in ``refused_marks``. Returns each
    mark's score, status, outcome and id.
    """
    run = Run(spark, "load_exam_results", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(loads.load_exam_results(run.inputs))
    return run.outputs["result_load_outcomes"]


def load_warnings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Load warnings issued manually by staff, timestamped with the run time.

    Appends to ``student_warning`` and quarantines rejected lines in ``refused_warnings``. Returns the new rows.
    """
    run = Run(spark, "load_warnings", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(loads.load_warnings(run.inputs, run_time))
    return run.outputs.last_written("student_warning")


def update_courses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Apply partial course updates that set only the listed columns, including to null.

    Overwrites ``course`` and quarantines lines that violate a constraint in ``refused_course_updates``.
    Returns the updated table, with the number of lines applied to each course.
    """
    run = Run(spark, "update_courses", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(edits.update_courses(run.inputs))
    return run.outputs.last_written("course")


def delete_courses(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Delete the requested courses, unless registrations, exams or other courses still reference them.

    Overwrites ``course``. Returns the reference counts and outcome for each requested course.
    """
    run = Run(spark, "delete_courses", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(edits.delete_courses(run.inputs))
    return run.outputs["course_delete_outcomes"]


def merge_student_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Merge inserts, partial updates and deletes into the student table in ``line_id`` order.

    Overwrites ``student`` and quarantines lines that violate a constraint in ``refused_student_lines``.
    Returns the updated table.
    """
    run = Run(spark, "merge_student_intake", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(edits.merge_students(run.inputs))
    return run.outputs["student"]


def find_students_by_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match uploaded students to existing students by exact name."""
    tables = open_tables(spark, input_dir)
    return matching.find_exact_matches(tables["intake_rows"], tables["student"])


def match_duplicate_students(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find uploaded students who are probable duplicates of existing students, using fuzzy name matching.

    Returns one row per matched line: the best-matching student, the type of difference
    (FORMATTING: case, spaces, accents or punctuation; WORD_ORDER; or one TYPO), the counts of existing
    students with fuzzy and exact name matches, and a similarity score of at most 1.
    """
    tables = open_tables(spark, input_dir)
    return matching.find_probable_duplicates(tables["intake_rows"], tables["student"])


def match_applicants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each application to the most likely existing student by name or alias.

    Names may differ as in ``match_duplicate_students``; exact matches are reported as FORMATTING. ``namesake_count``
    is the number of students sharing the matched name, so a match is unambiguous only when it is 1.
    """
    tables = open_tables(spark, input_dir)
    return matching.match_applicants_to_students(
        tables["student_applications"], tables["student"], tables["student_aliases"]
    )


def student_rows_by_name(
    spark: SparkSession, input_dir: str, name: str | None | EllipsisType = ...
) -> DataFrame:
    """Return the full record of every student with exactly this name, defaulting to the most common name.

    A null, empty or unknown name returns no rows.
    """
    student = open_tables(spark, input_dir)["student"]
    name = matching.get_most_common_name(student) if name is ... else name
    return student.filter(col("name") == lit(name or None))
