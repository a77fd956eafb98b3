"""Jobs that grade results and correct their scores."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.functions.grades import (
    CONVENTIONAL_BANDS,
    Bands,
    create_letter_grade_function,
    letter_grade,
)
from rollbook.plans.grading import corrections, letters
from rollbook.plans.intake.loads import load_exam_results
from rollbook.sources.publishing import Append, Run
from rollbook.sources.tables import open_tables


def apply_grades(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Compute and store the letter grade of every exam result.

    Overwrites ``exam_results`` and returns the updated table.
    """
    run = Run(spark, "apply_grades", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish({"exam_results": letters.grade_all(run.inputs["exam_results"])})
    return run.outputs["exam_results"]


def grade_selected_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
    strict: bool = False,
    result_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Grade only the results in ``result_ids``, defaulting to those referenced in ``score_updates``.

    Overwrites ``exam_results`` using the stored scores and writes unknown ids to ``grading_errors``; with ``strict``,
    any unknown id fails the run instead. Returns the old and new grade for each id.
    """
    run = Run(
        spark,
        "grade_selected_results",
        input_dir,
        output_dir,
        run_time,
        result_ids=result_ids,
    )
    if not run.finished:
        if result_ids is None:
            selected_ids = run.inputs["score_updates"].select("result_id")
        else:
            selected_ids = spark.createDataFrame(
                pa.table({"result_id": pa.array(result_ids, pa.int64())})
            )
        run.publish(
            letters.grade_selected(run.inputs["exam_results"], selected_ids, strict)
        )
    return run.outputs["grading_outcomes"]


def post_and_grade_results(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Load mark sheets and grade only the new results in a single run.

    Appends to ``exam_results`` and quarantines rejected marks in ``refused_marks``. New rows are graded before the append,
    so existing results are not rewritten. Returns the full table with the new rows flagged.
    """
    run = Run(spark, "post_and_grade_results", input_dir, output_dir, run_time)
    if not run.finished:
        load_outputs = load_exam_results(run.inputs)
        run.publish(
            {
                **load_outputs,
                "exam_results": Append(
                    letters.grade_all(load_outputs["exam_results"].rows)
                ),
            }
        )
    return run.outputs.with_last_append_marked("exam_results")


def regrade_with_bands(
    spark: SparkSession,
    input_dir: str,
    bands: Bands = CONVENTIONAL_BANDS,
    null_grade: str | None = None,
) -> DataFrame:
    """Return the grade of every result under custom grade bands, without storing it."""
    exam_results = open_tables(spark, input_dir)["exam_results"]
    return exam_results.select(
        "id", "score", letter_grade(col("score"), bands, null_grade).alias("grade")
    )


def sql_letter_grade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register ``letter_grade(score)`` as a SQL function and use it to count results by course and grade."""
    open_tables(spark, input_dir).create_views("exam_results", "registration")
    create_letter_grade_function(spark)
    return spark.sql("""
        WITH graded AS (
            SELECT registration.course_id, letter_grade(exam_results.score) AS grade
            FROM exam_results JOIN registration ON exam_results.registration_id = registration.id
        )
        SELECT course_id, grade, count(*) AS result_count FROM graded GROUP BY course_id, grade
        """)


def batch_update_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each batch of score corrections would commit, and its first failing update, if any."""
    tables = open_tables(spark, input_dir)
    return corrections.batch_outcomes(
        corrections.check_updates(tables["score_updates"], tables["exam_results"])
    )


def batch_update_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Apply each batch of score corrections atomically.

    Overwrites ``exam_results``, records each batch in ``batch_outcomes`` and quarantines failed batches in
    ``rolled_back_updates``. Returns the updated table, with the ``applied_seq`` that set each corrected score.
    """
    run = Run(spark, "batch_update_scores", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(
            corrections.apply_batches(
                run.inputs["exam_results"], run.inputs["score_updates"]
            )
        )
    return run.outputs.last_written("exam_results")


def correction_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how the pending corrections would change each course's scores and letter grades."""
    tables = open_tables(spark, input_dir)
    return corrections.compute_impact_by_course(
        tables["exam_results"], tables["score_updates"], tables["registration"]
    )


def score_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Build the version history of each corrected score, so that earlier values can be looked up.

    Writes ``score_history`` and returns it.
    """
    run = Run(spark, "score_history", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(
            {
                "score_history": corrections.build_score_history(
                    run.inputs["exam_results"], run.inputs["score_updates"]
                )
            }
        )
    return run.outputs["score_history"]
