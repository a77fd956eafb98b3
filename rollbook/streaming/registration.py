"""Streaming transformations and micro-batch processors for registration changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from rollbook.functions.clock import truncate_to_hour, now
from rollbook.operators.joins import filter_by_keys
from rollbook.operators.ordering import next_id, with_sparse_ids
from rollbook.plans.registration import audit, changes, gate
from rollbook.plans.results import get_passed_courses
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.schemas import BIGINT, INT, TEXT, TIMESTAMP, struct
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Tables
from rollbook.streaming.arrivals import deduplicate_stream, filter_unpublished
from rollbook.streaming.keyed import KeyedTable
from rollbook.streaming.runner import MicroBatch

HOURLY_CHANGES = KeyedTable(
    "hourly_changes",
    ["course_id", "hour_start"],
    struct(
        course_id=BIGINT,
        hour_start=TIMESTAMP,
        insert_count=BIGINT,
        delete_count=BIGINT,
        update_count=BIGINT,
    ),
    additive=True,
)

_REQUEST_FIELDS = {"change_id": BIGINT, "student_id": BIGINT, "course_id": BIGINT}
VERDICT_TABLES = {"eligibility_verdicts": struct(**_REQUEST_FIELDS, verdict=TEXT)}
ADMISSION_TABLES = {
    "admitted_requests": struct(**_REQUEST_FIELDS, registration_id=BIGINT),
    "refused_requests": struct(
        **_REQUEST_FIELDS, outcome=TEXT, error_code=INT, error_message=TEXT
    ),
}


def get_registration_requests(change_feed: DataFrame) -> DataFrame:
    """Return deduplicated registration requests (inserts) from the change feed."""
    return deduplicate_stream(
        change_feed.filter("op = 'INSERT'").select(*_REQUEST_FIELDS)
    )


def build_audit_entries(change_feed: DataFrame) -> DataFrame:
    """Build an audit entry for each deduplicated insert and delete."""
    audited_df = change_feed.filter(col("op").isin(*audit.AUDITED_OPS)).select(
        *_REQUEST_FIELDS, "op", "change_ts"
    )
    return deduplicate_stream(audited_df).select(
        "change_id", *audit.build_change_audit_columns()
    )


def get_timestamped_changes(change_feed: DataFrame) -> DataFrame:
    """Return deduplicated inserts, deletes and updates with a non-null timestamp."""
    timestamped_df = change_feed.filter(
        col("op").isin(*changes.OPS) & col("change_ts").isNotNull()
    )
    return deduplicate_stream(
        timestamped_df.select("change_id", "op", "course_id", "change_ts")
    )


def count_hourly(batch: MicroBatch) -> Outputs:
    """Add a micro-batch to the hourly change counts per course, using client event time."""
    counts_df = batch.rows.groupBy(
        "course_id", truncate_to_hour(col("change_ts")).alias("hour_start")
    ).agg(
        *(count_if(col("op") == op).alias(f"{op.lower()}_count") for op in changes.OPS)
    )
    return HOURLY_CHANGES.upsert(batch, counts_df)


class AuditProcessor:
    """Appends each micro-batch to the audit trail with increasing, non-consecutive IDs."""

    def __init__(self, published: Tables):
        self._audited_before = audit.get_audited_changes(published)
        self._knows_all = self._audited_before.isEmpty()
        self._next_id = next_id(published["audit_trail"])
        self._has_appended = False

    def __call__(self, batch: MicroBatch) -> Outputs:
        if self._has_appended:
            self._next_id = max(
                self._next_id, next_id(batch.tables.last_written("audit_trail"))
            )
        self._has_appended = True
        entries_df = (
            batch.rows
            if self._knows_all
            else filter_unpublished(batch.rows, self._audited_before, ["change_id"])
        )
        return {"audit_trail": Append(with_sparse_ids(entries_df, self._next_id))}


class EligibilityProcessor:
    """Checks eligibility for each micro-batch of requests. Passed prerequisites are computed once at startup."""

    def __init__(self, inputs: Tables):
        self._course = inputs["course"]
        attempts_df = filter_by_keys(
            inputs["registration"],
            self._course.selectExpr("prerequisite_course_id AS course_id"),
        )
        self._passed = materialize(
            get_passed_courses(attempts_df, inputs["exam_results"])
        )

    def __call__(self, batch: MicroBatch) -> Outputs:
        requests_df = materialize(batch.rows)
        verdicts_df = gate.with_verdict(requests_df, *self.evidence(requests_df))
        return {
            "eligibility_verdicts": Append(
                verdicts_df.select(*_REQUEST_FIELDS, "verdict")
            )
        }

    def evidence(self, requests_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Filter courses and passed courses to the request keys, so small batches avoid a full-table shuffle."""
        courses_df = filter_by_keys(
            self._course, requests_df.selectExpr("course_id AS id")
        )
        return courses_df, filter_by_keys(
            self._passed, requests_df.select("student_id")
        )


class RegistrationProcessor:
    """Stores and audits accepted requests and rejects the rest. IDs continue from the highest published ID."""

    def __init__(self, inputs: Tables, published: Tables):
        self._student = inputs["student"]
        self._gatekeeper = EligibilityProcessor(inputs)
        self._next_id = next_id(published["registration"])
        self._next_audit_id = next_id(published["audit_trail"])

    def __call__(self, batch: MicroBatch) -> Outputs:
        requests_df = materialize(batch.rows)
        students_df = filter_by_keys(
            self._student, requests_df.selectExpr("student_id AS id")
        )
        is_accepted = col("outcome") == gate.ACCEPTED
        outcomes_df = gate.with_outcome(
            requests_df, students_df, *self._gatekeeper.evidence(requests_df)
        )
        outcomes_df = changes.number_accepted(outcomes_df, is_accepted)
        registration_id = (col("position") + self._next_id).alias("registration_id")
        outputs = {
            **changes.store_accepted(
                outcomes_df, self._next_id, self._next_audit_id, now()
            ),
            "admitted_requests": Append(
                outcomes_df.filter(is_accepted).select(
                    *_REQUEST_FIELDS, registration_id
                )
            ),
            "refused_requests": Append(
                gate.with_prerequisite_error(
                    outcomes_df.filter(~is_accepted).drop("position")
                )
            ),
        }
        accepted_count = outcomes_df.filter(is_accepted).count()
        self._next_id += accepted_count
        self._next_audit_id += accepted_count
        return outputs
