"""Multi-step pipelines in which each step reads the previous step's changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from rollbook.functions.grades import FAILING_LETTER
from rollbook.operators.changes import union_all
from rollbook.plans.grading import corrections, letters
from rollbook.plans.results import join_results_to_registrations
from rollbook.plans.standing import sanctions
from rollbook.sources.publishing import Outputs, with_outputs
from rollbook.sources.tables import TableMap


def warn_and_suspend(
    tables: TableMap, failing: DataFrame, run_time: datetime
) -> Outputs:
    """Warn the ``failing`` students, then apply suspensions based on both existing and new warnings."""
    warning_outputs = sanctions.issue_warnings(
        tables["student_warning"], failing, run_time
    )
    return warning_outputs | sanctions.suspend_students(
        with_outputs(tables, warning_outputs), run_time
    )


def close_term(tables: TableMap, run_time: datetime) -> Outputs:
    """Apply score corrections, assign grades, issue warnings and suspend students."""
    correction_outputs = corrections.apply_batches(
        tables["exam_results"], tables["score_updates"]
    )
    grading_outputs = {
        "exam_results": letters.grade_all(correction_outputs["exam_results"])
    }
    # Neither step changes a result's status, so warnings can be computed from the uncorrected table.
    failing = sanctions.failing_students(tables["exam_results"], tables["registration"])
    return (
        correction_outputs
        | grading_outputs
        | warn_and_suspend(tables, failing, run_time)
    )


def summarize_term(tables: TableMap, graded_results: DataFrame) -> DataFrame:
    """Return each student's standing with their counts of F grades and corrected results."""
    has_failing_grade = col("grade") == FAILING_LETTER
    is_corrected = col("applied_seq").isNotNull()
    counts = (
        join_results_to_registrations(
            graded_results.filter(has_failing_grade | is_corrected),
            tables["registration"],
        )
        .groupBy("student_id")
        .agg(
            count_if(has_failing_grade).alias("f_count"),
            count_if(is_corrected).alias("corrected_count"),
        )
    )
    return (
        _get_standing(tables)
        .join(counts, "student_id", "left")
        .fillna(0, ["f_count", "corrected_count"])
    )


def summarize_runs(tables: TableMap, audits: Sequence[DataFrame]) -> DataFrame:
    """Return each student's final standing, their audit count across runs and the first run that audited them."""
    audit_summary = (
        union_all(
            audit.select("student_id", lit(run_number).alias("run"))
            for run_number, audit in enumerate(audits, 1)
        )
        .groupBy("student_id")
        .agg(count("*").alias("audit_count"), F.min("run").alias("first_run"))
    )
    return (
        _get_standing(tables)
        .join(audit_summary, "student_id", "left")
        .fillna({"audit_count": 0})
    )


def _get_standing(tables: TableMap) -> DataFrame:
    return sanctions.with_warning_count(tables["student"], tables["student_warning"])
