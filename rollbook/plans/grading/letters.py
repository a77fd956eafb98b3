"""Assign letter grades to exam results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from rollbook.functions.grades import letter_grade
from rollbook.operators.changes import update_rows
from rollbook.operators.constraints import require_no_violations
from rollbook.operators.joins import select_with_key, filter_by_keys
from rollbook.sources.publishing import Outputs
from rollbook.sources.scratch import materialize

NO_SUCH_RESULT = "No exam result has this id."


def grade_all(exam_results: DataFrame) -> DataFrame:
    """Recompute ``grade`` from ``score`` for every result."""
    return exam_results.withColumn("grade", letter_grade(col("score")))


def grade_selected(
    exam_results: DataFrame, result_ids: DataFrame, strict: bool = False
) -> Outputs:
    """Grade the results listed in the single-column DataFrame ``result_ids``. With ``strict``, fail on unknown ids."""
    result_exists = col("result_exists")
    requested_ids = result_ids.toDF("result_id").dropna().distinct()
    matched_results = filter_by_keys(
        select_with_key(exam_results, "result_id", "score", "grade"), requested_ids
    )
    outcomes = materialize(
        requested_ids.join(
            matched_results.withColumn("result_exists", lit(True)), "result_id", "left"
        )
        .fillna({"result_exists": False})
        .select(
            "result_id",
            result_exists,
            "score",
            col("grade").alias("old_grade"),
            when(result_exists, letter_grade(col("score"))).alias("new_grade"),
        )
    )
    unknown_ids = outcomes.filter(~result_exists).select("result_id")
    if strict:
        require_no_violations(unknown_ids, NO_SUCH_RESULT)
    new_grades = outcomes.filter(result_exists).selectExpr(
        "result_id AS id", "new_grade AS grade"
    )
    return {
        "exam_results": update_rows(exam_results, new_grades),
        "grading_errors": unknown_ids.withColumn("error_message", lit(NO_SUCH_RESULT)),
        "grading_outcomes": outcomes,
    }
