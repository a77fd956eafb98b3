"""Streaming jobs.

Each reads the rows that have arrived in its input folder, publishes to ``output_dir`` and returns its
table as it then stands. Started again with the same folders, it goes on where it stopped.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.clock import DRY_RUN_TIME
from rollbook.plans.monitoring.sessions import mutual_waits
from rollbook.plans.registration.audit import get_audited_changes
from rollbook.plans.standing.sanctions import suspend_students
from rollbook.sources.publishing import Append, Outputs, Run
from rollbook.sources.tables import Tables
from rollbook.streaming import corrections, registration, standing
from rollbook.streaming.arrivals import filter_unpublished
from rollbook.streaming.runner import MicroBatch, TriggerConfig, StreamRun


def stream_eligibility(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Check requests to register against their prerequisites as they arrive.

    Appends to ``eligibility_verdicts``.
    """
    run = StreamRun(spark, "stream_eligibility", input_dir, output_dir, pace)
    requests = registration.get_registration_requests(run.read("register_changes"))
    tables = run.publish(
        requests,
        registration.EligibilityProcessor(run.inputs),
        registration.VERDICT_TABLES,
    )
    return tables["eligibility_verdicts"]


def stream_register_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run registration continuously: gate each request, and store and audit it or set it aside.

    Appends to ``registration``, ``audit_trail`` and ``refused_requests``. Returns the admitted requests
    with their new ids.
    """
    run = StreamRun(spark, "stream_register_students", input_dir, output_dir, pace)
    requests = registration.get_registration_requests(run.read("register_changes"))
    registrar = registration.RegistrationProcessor(run.inputs, run.tables)
    return run.publish(requests, registrar, registration.ADMISSION_TABLES)[
        "admitted_requests"
    ]


def stream_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write the audit rows of registration inserts and deletes as they arrive.

    Appends to ``audit_trail``. Returns the audit row of each change.
    """
    return get_audited_changes(
        _run_audit_stream(spark, input_dir, output_dir, pace)
    ).drop("id")


def stream_shared_audit_trail(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DRY_RUN_TIME,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Suspend the students who are due, and then audit registration changes as they arrive, in the same trail.

    Rewrites ``student`` once for each run time and appends to ``audit_trail``. Returns the whole trail.
    """
    run = Run(spark, "suspend_students", input_dir, output_dir, run_time)
    if not run.finished:
        run.publish(suspend_students(run.inputs, run_time))
    return _run_audit_stream(spark, run.folder.path, run.folder.path, pace)[
        "audit_trail"
    ]


def stream_hourly_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count registration changes by course and hour as they arrive, to watch the rush.

    Keeps ``hourly_changes`` up to date. A late change counts in its own hour, however late it is.
    """
    run = StreamRun(spark, "stream_hourly_changes", input_dir, output_dir, pace)
    changes = registration.get_timestamped_changes(run.read("register_changes"))
    table = registration.HOURLY_CHANGES
    return table.read(
        run.publish(changes, registration.count_hourly, table.declaration)
    )


def stream_failing_students(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Keep the list of students with at least two failed results current as results arrive.

    Keeps ``failing_students`` up to date.
    """
    run = StreamRun(spark, "stream_failing_students", input_dir, output_dir, pace)
    failed = standing.get_failed_results(run.read("exam_results"))
    table = standing.FAILING_STUDENTS
    return table.read(
        run.publish(
            failed,
            partial(standing.count_fails, run.inputs["registration"]),
            table.declaration,
        )
    )


def stream_suspensions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Suspend a student as soon as their third warning arrives.

    Keeps ``suspended_students`` up to date. Sets each one's status in ``student`` and appends their row to
    ``audit_trail``, in the same version.
    """
    run = StreamRun(spark, "stream_suspensions", input_dir, output_dir, pace)
    warnings = standing.get_dated_warnings(run.read("student_warning"))
    suspender = standing.WarningProcessor(run.inputs, run.tables)
    new_tables = (
        standing.WARNING_TALLIES.declaration | standing.SUSPENDED_STUDENTS.declaration
    )
    return standing.SUSPENDED_STUDENTS.read(
        run.publish(warnings, suspender, new_tables)
    )


def stream_student_standing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    dated: datetime | None = None,
) -> DataFrame:
    """Warn a student once when their second failed result arrives, and suspend them at their third warning.

    Appends to ``student_warning`` and ``audit_trail`` and sets statuses in ``student``. New rows bear the time of their
    micro-batch, unless all are ``dated`` alike. Returns every student with their warnings and what happened to them.
    """
    run = StreamRun(spark, "stream_student_standing", input_dir, output_dir, pace)
    events = standing.get_failed_results(run.read("exam_results")).unionByName(
        standing.get_dated_warnings(run.read("student_warning")),
        allowMissingColumns=True,
    )
    keeper = standing.StandingProcessor(run.inputs, run.tables, dated)
    return standing.get_current_standing(
        run.publish(events, keeper, standing.STANDING_TALLIES.declaration)
    )


def stream_score_updates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Keep corrected scores current as corrections arrive in any order, each batch counting wholly or not at all.

    Keeps ``corrected_scores`` up to date.
    """
    run = StreamRun(spark, "stream_score_updates", input_dir, output_dir, pace)
    correct = partial(corrections.correct_scores, run.inputs["exam_results"])
    tables = run.publish(
        run.read("score_updates"), correct, corrections.CORRECTION_TABLES
    )
    return corrections.CORRECTED_SCORES.read(tables)


def stream_mutual_waits(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Raise an alert when arriving session rows show two sessions blocking each other.

    Appends to ``mutual_wait_alerts``.
    """
    run = StreamRun(spark, "stream_mutual_waits", input_dir, output_dir, pace)
    pairs = mutual_waits(run.read("session_snapshots"))
    name = "mutual_wait_alerts"

    def raise_alerts(batch: MicroBatch) -> Outputs:
        return {
            name: Append(
                filter_unpublished(
                    batch.rows,
                    batch.tables[name],
                    ["server_id", "snapshot_ts", "sid_a"],
                )
            )
        }

    return run.publish(pairs, raise_alerts, {name: pairs.schema})[name]


def _run_audit_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None, pace: TriggerConfig
) -> Tables:
    run = StreamRun(spark, "stream_audit", input_dir, output_dir, pace)
    return run.publish(
        registration.build_audit_entries(run.read("register_changes")),
        registration.AuditProcessor(run.tables),
        {},
    )
