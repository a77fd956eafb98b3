"""Jobs that warn and suspend students."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.plans.standing import sanctions, term
from rollbook.sources.publishing import Append, Run, require_run_time
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import open_tables

log = logging.getLogger(__name__)


def failing_students(
    spark: SparkSession, input_dir: str, min_fails: int = sanctions.FAILS_TO_WARN
) -> DataFrame:
    """List students with at least ``min_fails`` failed results (two by default).

    Failures are counted per result, not per course, and a later pass does not offset them.
    """
    tables = open_tables(spark, input_dir)
    return sanctions.failing_students(
        tables["exam_results"], tables["registration"], min_fails
    )


def issue_warnings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Warn every student who has at least two failed results, even if they were warned before.

    Appends to ``student_warning``. Returns the full table with the new rows flagged.
    """
    run = Run(spark, "issue_warnings", input_dir, output_dir, run_time)
    if not run.finished:
        failing = sanctions.failing_students(
            run.inputs["exam_results"], run.inputs["registration"]
        )
        run.publish(
            sanctions.issue_warnings(run.inputs["student_warning"], failing, run_time)
        )
    return run.outputs.with_last_append_marked("student_warning")


def suspension_candidates(
    spark: SparkSession,
    input_dir: str,
    min_warnings: int = sanctions.WARNINGS_TO_SUSPEND,
) -> DataFrame:
    """List students with at least ``min_warnings`` warnings (three by default), with status and latest warning date."""
    tables = open_tables(spark, input_dir)
    return sanctions.suspension_candidates(
        tables["student"], tables["student_warning"], min_warnings
    )


def suspend_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Suspend every student who has at least three warnings. Existing suspensions are never lifted.

    Rewrites ``student`` and appends to ``audit_trail``. Returns the updated table with audited students flagged.
    """
    run = Run(spark, "suspend_students", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(sanctions.suspend_students(run.inputs, run_time))
    log.info(sanctions.SUSPENSION_COMPLETED)
    return run.outputs.last_written("student")


def suspension_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Write audit records for suspension candidates without changing their status.

    Appends to ``audit_trail``. Returns the new rows with their student IDs.
    """
    run = Run(spark, "suspension_audit", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(
            {"audit_trail": Append(sanctions.suspension_audit(run.inputs, run_time))}
        )
    return run.outputs.last_written("audit_trail")


def close_term(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Close the term in one run: correct scores, grade results, issue warnings and suspend students.

    Publishes the outputs of all four steps as a single version. Returns each student's academic standing.
    """
    run = Run(spark, "close_term", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(term.close_term(run.inputs, run_time))
    return term.summarize_term(run.outputs, run.outputs.last_written("exam_results"))


def repeated_standing_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
    days: int = 3,
) -> DataFrame:
    """Issue warnings and suspensions daily from ``run_time``, with each run reading the previous run's output.

    Each day publishes its own version, so a restart resumes after the last completed day. Returns each
    student's final standing, their audit count and the first run that audited them.
    """
    if days < 1:
        raise ValueError("There must be at least one day.")
    require_run_time(output_dir, run_time)
    failing, audits = None, []
    for day_offset in range(days):
        daily_run_time = run_time + timedelta(days=day_offset)
        run = Run(
            spark,
            "standing_run",
            input_dir,
            output_dir,
            daily_run_time,
            first_day=run_time,
        )
        if not run.finished:
            tables = run.inputs
            # Exam results do not change between runs, so compute the failing students only once.
            if failing is None:
                failing = materialize(
                    sanctions.failing_students(
                        tables["exam_results"], tables["registration"]
                    )
                )
            run.publish(term.warn_and_suspend(tables, failing, daily_run_time))
        audits.append(run.outputs.last_written("audit_trail"))
        input_dir = output_dir = run.folder.path
    return term.summarize_runs(run.outputs, audits)
