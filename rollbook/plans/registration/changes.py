"""Apply the change feed of inserts, deletes and updates to the registration table."""

from collections import ChainMap
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from rollbook.functions.clock import timestamp_literal
from rollbook.functions.labels import first_matching_label
from rollbook.functions.text import render_template
from rollbook.operators.changes import delete_rows, insert_rows, union_all, update_rows
from rollbook.operators.constraints import is_orphaned, require_no_violations
from rollbook.operators.joins import (
    select_with_key,
    lookup_join,
    with_exists_flag,
    materialize_for_join,
)
from rollbook.operators.ordering import assign_ids, next_id
from rollbook.plans.registration import gate
from rollbook.plans.registration.audit import (
    AUDITED_OPS,
    PAYLOAD_TEMPLATE,
    build_audit_columns,
)
from rollbook.plans.results import ENROLMENT_KEY
from rollbook.session import TUNING_DEFAULTS, temporary_defaults
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.scratch import materialize, materialize_with_metrics
from rollbook.sources.tables import TableMap

OPS = ("INSERT", "DELETE", "UPDATE")

DELETED = "DELETED"
NOT_FOUND = "NOT_FOUND"
HAS_RESULTS = "HAS_RESULTS"
UNKNOWN_OP = "UNKNOWN_OP"

_VALIDATED_COLUMNS = [
    "change_id",
    "txn_id",
    "op",
    "registration_id",
    *ENROLMENT_KEY,
    "outcome",
]


def register_students(
    tables: TableMap, run_time: datetime, strict: bool = False
) -> Outputs:
    """Insert and audit valid requests, and quarantine the rest. With ``strict``, any rejection raises an error."""
    is_accepted = col("outcome") == gate.ACCEPTED
    requests = _validate_inserts(tables).select("change_id", *ENROLMENT_KEY, "outcome")
    requests = number_accepted(requests, is_accepted)
    rejected = gate.with_prerequisite_error(
        requests.filter(~is_accepted).drop("position")
    )
    if strict:
        require_no_violations(rejected, "Not every request can be registered.")
    first_id = next_id(tables["registration"])
    return {
        **store_accepted(requests, first_id, next_id(tables["audit_trail"]), run_time),
        "refused_requests": rejected,
        "request_outcomes": requests.withColumn(
            "registration_id", col("position") + first_id
        ).drop("position"),
    }


def register_transactions(tables: TableMap, run_time: datetime) -> Outputs:
    """Insert and audit requests by transaction, committing only transactions in which every request is valid."""
    requests = materialize(
        _validate_inserts(tables).select(
            "change_id", "txn_id", *ENROLMENT_KEY, "outcome"
        )
    )
    is_rejected = col("outcome") != gate.ACCEPTED
    failed_txn_ids = requests.filter(is_rejected).select("txn_id").distinct()
    numbered = number_accepted(
        lookup_join(requests, failed_txn_ids, "txn_id", found="undone"), ~col("undone")
    )
    first_failure = F.min(when(is_rejected, struct("change_id", "outcome")))
    transactions = requests.groupBy("txn_id").agg(
        count("*").alias("request_count"),
        first_failure.isNull().alias("committed"),
        first_failure["change_id"].alias("failed_change_id"),
        first_failure["outcome"].alias("fault"),
    )
    return {
        **store_accepted(
            numbered,
            next_id(tables["registration"]),
            next_id(tables["audit_trail"]),
            run_time,
        ),
        "undone_requests": gate.with_prerequisite_error(
            numbered.filter("undone").select(requests.columns)
        ),
        "transaction_outcomes": transactions,
    }


def drop_registrations(tables: TableMap, run_time: datetime) -> Outputs:
    """Delete and audit the requested registrations, except those that have exam results."""
    is_deleted = col("outcome") == DELETED
    requests = number_accepted(
        _validate_deletes(tables).drop("txn_id", "op"), is_deleted
    )
    audit_id = (col("position") + next_id(tables["audit_trail"])).alias("id")
    old_data = when(is_deleted, render_template(PAYLOAD_TEMPLATE)).alias("old_data")
    outcomes = requests.select("change_id", "registration_id", "outcome", old_data)
    return {
        "registration": delete_rows(
            tables["registration"],
            requests.filter(is_deleted).select("registration_id"),
        ),
        "audit_trail": Append(
            requests.filter(is_deleted).select(
                audit_id, *build_audit_columns(lit(False), timestamp_literal(run_time))
            )
        ),
        "refused_drops": outcomes.filter(col("outcome") == HAS_RESULTS).drop(
            "old_data"
        ),
        "drop_outcomes": outcomes,
    }


def apply_feed(tables: TableMap, run_time: datetime) -> Outputs:
    """Merge inserts, deletes and updates into the registration table, tagging each row with its ``origin``."""
    relevant_registrations, max_values = materialize_with_metrics(
        _get_relevant_registrations(tables), id=F.max("id")
    )
    op = col("op")
    is_applied = col("outcome").isin(gate.ACCEPTED, DELETED)
    changes = _validate_feed(tables, relevant_registrations).withColumn(
        "audited", is_applied & op.isin(*AUDITED_OPS)
    )
    changes = number_accepted(changes, col("audited"), insert_position=op == "INSERT")
    # Numbered rows are clustered in storage, so a scan for either subset skips the other.
    audited = changes.filter("audited")
    unaudited = changes.filter("NOT audited")
    inserts = audited.filter(op == "INSERT")
    deletes = audited.filter(op == "DELETE")
    updates = unaudited.filter(is_applied)

    latest_updates = updates.groupBy(col("registration_id").alias("id")).agg(
        *(max_by(column, "change_id").alias(column) for column in ENROLMENT_KEY),
        lit("UPDATED").alias("origin")
    )
    # Use a known existing id as a lower bound so the max id scan can prune every row group below it.
    max_id_filter = (
        lit(True) if max_values["id"] is None else col("id") >= max_values["id"]
    )
    new_id = col("insert_position") + next_id(
        tables["registration"].filter(max_id_filter)
    )
    merged = delete_rows(tables["registration"], deletes.select("registration_id"))
    merged = update_rows(merged.withColumn("origin", lit("KEPT")), latest_updates)
    merged = insert_rows(
        merged, inserts.withColumns({"id": new_id, "origin": lit("INSERTED")})
    )

    audit_id = (col("position") + next_id(tables["audit_trail"])).alias("id")
    return {
        "registration": merged,
        "audit_trail": Append(
            audited.select(
                audit_id,
                *build_audit_columns(op == "INSERT", timestamp_literal(run_time))
            )
        ),
        "refused_changes": gate.with_prerequisite_error(
            unaudited.filter(~is_applied).select(_VALIDATED_COLUMNS)
        ),
    }


def number_accepted(
    changes: DataFrame, is_accepted: Column, **subsets: Column
) -> DataFrame:
    """Assign accepted changes a zero-based ``position`` in arrival order, and number any ``subsets`` of them likewise.

    All new ids are derived from these positions.
    """
    return assign_ids(
        changes,
        ["change_id"],
        start=0,
        name="position",
        only=is_accepted,
        subsets=subsets,
    )


def store_accepted(
    requests: DataFrame, first_id: int, first_audit_id: int, run_time: datetime
) -> Outputs:
    """Append a registration and an audit row for each request that ``number_accepted`` assigned a position."""
    position = col("position")
    accepted = requests.filter(position.isNotNull())
    audit_columns = build_audit_columns(lit(True), timestamp_literal(run_time))
    return {
        "registration": Append(
            accepted.select((position + first_id).alias("id"), *ENROLMENT_KEY)
        ),
        "audit_trail": Append(
            accepted.select((position + first_audit_id).alias("id"), *audit_columns)
        ),
    }


def _get_relevant_registrations(tables: TableMap) -> DataFrame:
    """Return prerequisite attempts (flagged ``attempt``) and delete or update targets (``named``) in a single scan."""
    referenced_ids = _get_referenced_ids(tables, "DELETE", "UPDATE").withColumnRenamed(
        "registration_id", "id"
    )
    return lookup_join(
        gate.get_feed_attempts(tables, found="attempt"),
        referenced_ids,
        "id",
        found="named",
    ).filter("attempt OR named")


def _get_result_statuses(registration: DataFrame, exam_results: DataFrame) -> DataFrame:
    """Materialize each registration's distinct result statuses for reuse by the prerequisite and delete checks."""
    results = lookup_join(
        exam_results,
        select_with_key(registration, "registration_id"),
        "registration_id",
        "left_semi",
    )
    # These defaults let any session use a hash join if the ids fit in memory, which avoids sorting a hot key's results.
    with temporary_defaults(results.sparkSession, TUNING_DEFAULTS):
        return materialize(results.select("registration_id", "status").distinct())


def _validate_feed(tables: TableMap, relevant_registrations: DataFrame) -> DataFrame:
    """Return the deduplicated changes with their ``outcome``. Only ``relevant_registrations`` and their results affect it."""
    results = _get_result_statuses(relevant_registrations, tables["exam_results"])
    inserts = _validate_inserts(
        ChainMap({"exam_results": results}, tables),
        relevant_registrations.filter("attempt"),
    )

    existing = relevant_registrations.filter("named").withColumnRenamed(
        "id", "registration_id"
    )
    edits = _validate_edits(
        gate.get_submitted_changes(tables["register_changes"], "DELETE", "UPDATE"),
        existing,
        results,
    )
    edits = with_exists_flag(edits, "student_id", tables["student"], "student_known")
    edits = with_exists_flag(edits, "course_id", tables["course"], "course_known")
    # Updates must satisfy the foreign key constraints, but bypass the prerequisite check.
    edit_outcome = (
        when(col("outcome") != gate.ACCEPTED, col("outcome"))
        .when(is_orphaned("student_id", "student_known"), gate.STUDENT_NOT_FOUND)
        .when(is_orphaned("course_id", "course_known"), gate.COURSE_NOT_FOUND)
        .otherwise(gate.ACCEPTED)
    )
    unknown_ops = (
        tables["register_changes"]
        .filter(col("op").isNull() | ~col("op").isin(*OPS))
        .distinct()
        .withColumn("outcome", lit(UNKNOWN_OP))
    )
    validated_dfs = (inserts, edits.withColumn("outcome", edit_outcome), unknown_ops)
    return union_all(df.select(_VALIDATED_COLUMNS) for df in validated_dfs)


def _validate_inserts(tables: TableMap, attempts: DataFrame | None = None) -> DataFrame:
    requests = gate.get_submitted_changes(tables["register_changes"], "INSERT")
    return gate.with_outcome(
        requests,
        tables["student"],
        tables["course"],
        gate.get_passed_prerequisites(tables, attempts),
    )


def _validate_deletes(tables: TableMap) -> DataFrame:
    referenced_ids = _get_referenced_ids(tables, "DELETE")
    existing = referenced_ids.join(
        select_with_key(tables["registration"], "registration_id", *ENROLMENT_KEY),
        "registration_id",
    )
    results = lookup_join(
        tables["exam_results"],
        referenced_ids.filter("first_delete IS NOT NULL"),
        "registration_id",
        "left_semi",
    )
    return _validate_edits(
        gate.get_submitted_changes(tables["register_changes"], "DELETE"),
        existing,
        results,
    )


def _get_referenced_ids(tables: TableMap, *ops: str) -> DataFrame:
    """Return each ``registration_id`` referenced by the given operation types, with its ``first_delete``."""
    referenced_ids = (
        tables["register_changes"]
        .filter(col("op").isin(*ops) & col("registration_id").isNotNull())
        .groupBy("registration_id")
        .agg(F.min(when(col("op") == "DELETE", col("change_id"))).alias("first_delete"))
    )
    return materialize_for_join(referenced_ids, tables["registration"])


def _validate_edits(
    edits: DataFrame, existing: DataFrame, results: DataFrame
) -> DataFrame:
    """Match each delete or update to its target row and add the ``outcome``.

    ``existing`` contains the target rows, each with its ``first_delete``. ``results`` must contain at least the
    exam results of the rows targeted for deletion.

    For deletes, the stored student and course replace the client-supplied values. Only the first
    delete of a row matches it, and updates never match a deleted row.
    """
    is_delete = col("op") == "DELETE"
    ids_with_results = results.groupBy("registration_id").agg(
        lit(True).alias("has_results")
    )
    existing = existing.select(
        "registration_id", "first_delete", struct(*ENROLMENT_KEY).alias("stored")
    )
    targets = existing.join(ids_with_results, "registration_id", "left")

    is_retained = col("stored").isNotNull() & (
        col("first_delete").isNull() | col("has_results")
    )
    outcome = first_matching_label(
        {
            gate.ACCEPTED: ~is_delete & is_retained,
            HAS_RESULTS: col("first_delete").isNotNull() & col("has_results"),
            DELETED: col("change_id") == col("first_delete"),
        },
        otherwise=NOT_FOUND,
    )
    key_values = {
        column: when(is_delete, col("stored")[column]).otherwise(col(column))
        for column in ENROLMENT_KEY
    }
    return (
        lookup_join(edits, targets, "registration_id")
        .withColumns({**key_values, "outcome": outcome})
        .select(_VALIDATED_COLUMNS)
    )
