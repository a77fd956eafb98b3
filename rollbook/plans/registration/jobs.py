"""Jobs that process the registration change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.plans.registration import audit, changes, feed, gate
from rollbook.sources.publishing import Run, with_outputs
from rollbook.sources.tables import open_tables


def eligibility_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check whether the student in each registration request has passed the course's prerequisite.

    The verdict is ELIGIBLE, PREREQUISITE_NOT_MET or COURSE_NOT_FOUND. This job is read-only.
    """
    tables = open_tables(spark, input_dir)
    requests = gate.get_submitted_changes(tables["register_changes"], "INSERT")
    verdicts = gate.with_verdict(
        requests, tables["course"], gate.get_passed_prerequisites(tables)
    )
    return verdicts.select("change_id", "student_id", "course_id", "verdict")


def register_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Register the students whose requests pass the prerequisite and foreign key checks.

    Appends to ``registration`` and ``audit_trail``, and quarantines rejected requests in ``refused_requests``;
    with ``strict``, any rejection fails the run instead. Returns each request's outcome and new id.
    """
    run = Run(spark, "register_students", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(changes.register_students(run.inputs, run_time, strict))
    return run.outputs["request_outcomes"]


def register_students_strict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Register students by transaction: one invalid request rolls back its entire transaction.

    Appends to ``registration`` and ``audit_trail``, and quarantines rolled-back requests in ``undone_requests``.
    Returns each transaction's commit status and its first failed request, if any.
    """
    run = Run(spark, "register_students_strict", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(changes.register_transactions(run.inputs, run_time))
    return run.outputs["transaction_outcomes"]


def drop_registrations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Delete the requested registrations, unless exam results reference them.

    Rewrites ``registration``, appends to ``audit_trail`` and quarantines rejected requests in ``refused_drops``.
    Returns each request's outcome, with the audited values of the deleted row.
    """
    run = Run(spark, "drop_registrations", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(changes.drop_registrations(run.inputs, run_time))
    return run.outputs["drop_outcomes"]


def apply_register_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Merge all inserts, deletes and updates from the feed into the registration table.

    Rewrites ``registration``, appends to ``audit_trail`` and quarantines rejected changes in ``refused_changes``.
    Returns the new table, with each row marked as KEPT, UPDATED or INSERTED.
    """
    run = Run(spark, "apply_register_changes", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(changes.apply_feed(run.inputs, run_time))
    return run.outputs.last_written("registration")


def audit_register_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
) -> DataFrame:
    """Record every submitted insert and delete in the audit trail, whether accepted or rejected.

    Appends to ``audit_trail``, skipping changes recorded by a previous run. Returns the audit row for each change.
    """
    run = Run(spark, "audit_register_changes", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(audit.audit_feed(run.inputs))
    return audit.get_audited_changes(run.outputs)


def replay_audit_trail(
    spark: SparkSession, input_dir: str, with_feed: bool = True
) -> DataFrame:
    """Replay the audit trail to reconstruct the registration intervals of each student-course pair.

    By default, unaudited changes in the feed are included as if they had been audited. If ``with_feed`` is false,
    only the audit trail stored in ``input_dir`` is used. This job is read-only.
    """
    tables = open_tables(spark, input_dir)
    return audit.build_registration_intervals(
        with_outputs(tables, audit.audit_feed(tables) if with_feed else {})[
            "audit_trail"
        ]
    )


def daily_enrolment_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute projected daily enrolment per course, assuming every insert and delete is accepted."""
    tables = open_tables(spark, input_dir)
    return feed.compute_daily_enrolment(
        tables["register_changes"], tables["registration"]
    )


def feed_delivery_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the delivery count and lag in seconds for each registration change."""
    return feed.build_delivery_report(open_tables(spark, input_dir)["register_changes"])
