"""The audit trail of the registration table. Inserts and deletes are audited; updates are not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, when

from rollbook.functions.text import render_template
from rollbook.operators.ordering import (
    OrderedGroups,
    RunningAggregate,
    assign_ids,
    nearest,
    next_id,
)
from rollbook.plans.registration.gate import get_submitted_changes
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.tables import Tables

AUDITED_OPS = ("INSERT", "DELETE")

# Consumers of the existing audit trail match on these exact strings, including the misspelling.
AUDITED_TABLE = "Register"
INSERTING, DELETING = "INSERTING", "DELETING"
PAYLOAD_TEMPLATE = "STUDENT ID = {student_id} ,COURCE ID = {course_id}"


def build_audit_columns(is_insert: Column, audit_ts: Column) -> list[Column]:
    """Build the audit row columns, excluding the id, for an inserted or deleted registration."""
    return [
        lit(AUDITED_TABLE).alias("table_name"),
        when(is_insert, INSERTING).otherwise(DELETING).alias("operation"),
        when(~is_insert, render_template(PAYLOAD_TEMPLATE)).alias("old_data"),
        when(is_insert, render_template(PAYLOAD_TEMPLATE)).alias("new_data"),
        audit_ts.alias("audit_ts"),
    ]


def build_change_audit_columns() -> list[Column]:
    """Build the audit columns for a submitted insert or delete, using its submitted values and client timestamp."""
    return build_audit_columns(col("op") == "INSERT", col("change_ts"))


def get_audited_changes(tables: Tables) -> DataFrame:
    """Return the audit rows for submitted changes, each with its ``change_id``."""
    return tables.annotated("audit_trail").filter("change_id IS NOT NULL")


def audit_feed(tables: Tables) -> Outputs:
    """Append audit rows for the changes that no previous run has audited."""
    changes = get_submitted_changes(tables["register_changes"], *AUDITED_OPS).drop(
        "txn_id", "registration_id"
    )
    unaudited = changes.join(
        get_audited_changes(tables).select("change_id"), "change_id", "left_anti"
    )
    numbered = assign_ids(
        unaudited, ["change_id"], start=next_id(tables["audit_trail"])
    )
    return {
        "audit_trail": Append(
            numbered.select("change_id", "id", *build_change_audit_columns())
        )
    }


def build_registration_intervals(audit_trail: DataFrame) -> DataFrame:
    """Reconstruct the registration intervals of each student-course pair by parsing the audit payloads.

    Events are ordered by timestamp and id, and only those that change the pair's registration state are used. A
    leading delete closes an interval that predates the trail. Rows missing a student, course or timestamp are ignored.
    """
    key_columns = ["student_id", "course_id"]
    is_insert = col("opens")
    payload = when(is_insert, col("new_data")).otherwise(col("old_data"))
    pattern = (
        "^"
        + PAYLOAD_TEMPLATE.format(student_id="(-?[0-9]+)", course_id="(-?[0-9]+)")
        + r"\z"
    )
    parsed_ids = (
        regexp_extract(payload, pattern, n).try_cast("bigint").alias(name)
        for n, name in enumerate(key_columns, 1)
    )
    events = (
        audit_trail.filter(
            (col("table_name") == AUDITED_TABLE)
            & col("operation").isin(INSERTING, DELETING)
        )
        .withColumn("opens", col("operation") == INSERTING)
        .select(*parsed_ids, "opens", "audit_ts", "id")
        .dropna()
    )
    events = assign_ids(events, ["audit_ts", "id"], name="place")
    groups = OrderedGroups(events, key_columns, "place")
    transitions = groups.with_running(
        events, was_open=RunningAggregate(nearest, is_insert)
    ).filter("NOT opens <=> was_open")
    starts_interval = is_insert | col("was_open").isNull()
    return (
        groups.with_running(
            transitions,
            earlier=RunningAggregate(F.sum, starts_interval.cast("int")),
            next_ts=RunningAggregate(F.min, col("audit_ts"), after=True),
        )
        .filter(starts_interval)
        .selectExpr(
            *key_columns,
            "int(coalesce(earlier, 0) + 1) AS spell_no",
            "IF(opens, audit_ts, NULL) AS from_ts",
            "IF(opens, next_ts, audit_ts) AS to_ts",
        )
    )
