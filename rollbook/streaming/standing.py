"""Streaming transformations and micro-batch processors for exam results and student warnings."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    greatest,
    lit,
    row_number,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from rollbook.functions.clock import now, timestamp_literal_seconds
from rollbook.functions.grades import is_fail
from rollbook.operators.changes import update_rows
from rollbook.operators.joins import count_by, fetch_by_keys, select_with_key
from rollbook.operators.ordering import assign_ids, next_id
from rollbook.plans.standing import sanctions
from rollbook.plans.standing.sanctions import FAILS_TO_WARN, WARNINGS_TO_SUSPEND
from rollbook.sources.publishing import Append, Outputs
from rollbook.sources.schemas import BIGINT, TEXT, TIMESTAMP, struct
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import Tables
from rollbook.streaming.keyed import KeyedTable
from rollbook.streaming.runner import MicroBatch

FAILING_STUDENTS = KeyedTable(
    "failing_students",
    ["student_id"],
    struct(student_id=BIGINT, fail_count=BIGINT),
    additive=True,
    shown=f"fail_count >= {FAILS_TO_WARN}",
)

# Per-student warning state. Its size is bounded regardless of the number of warnings.
WARNING_TALLIES = KeyedTable(
    "warning_tallies",
    ["student_id"],
    struct(
        student_id=BIGINT,
        old_status=TEXT,
        warning_count=BIGINT,
        first_dates=ArrayType(TIMESTAMP),
        last_warning_date=TIMESTAMP,
    ),
)
SUSPENDED_STUDENTS = KeyedTable(
    "suspended_students",
    ["student_id"],
    struct(
        student_id=BIGINT,
        old_status=TEXT,
        new_status=TEXT,
        warning_count=BIGINT,
        third_warning_date=TIMESTAMP,
        last_warning_date=TIMESTAMP,
    ),
)

# warning_count includes the warning issued for failed results.
STANDING_TALLIES = KeyedTable(
    "standing_tallies",
    ["student_id"],
    struct(
        student_id=BIGINT,
        fail_count=BIGINT,
        warning_count=BIGINT,
        last_warning_date=TIMESTAMP,
    ),
)


def get_failed_results(exam_results: DataFrame) -> DataFrame:
    return exam_results.filter(is_fail()).select("registration_id")


def get_dated_warnings(student_warning: DataFrame) -> DataFrame:
    return student_warning.select("id", "student_id", "warning_date").dropna()


def count_fails(registration: DataFrame, batch: MicroBatch) -> Outputs:
    """Add a micro-batch of failed results to the per-student fail counts."""
    return FAILING_STUDENTS.upsert(
        batch, _count_fails_by_student(batch.rows, registration)
    )


def get_current_standing(tables: Tables) -> DataFrame:
    """Return all students with their warning count and whether the stream has ``warned`` and ``audited`` them."""
    totals_df = STANDING_TALLIES.read(tables).withColumnRenamed("student_id", "id")
    return (
        tables["student"]
        .join(totals_df, "id", "left")
        .fillna({"fail_count": 0, "warning_count": 0})
        .select(
            *tables["student"].columns,
            "warning_count",
            (col("fail_count") >= FAILS_TO_WARN).alias("warned"),
            (col("warning_count") >= WARNINGS_TO_SUSPEND).alias("audited"),
        )
    )


class SuspensionHandler:
    """Suspends students and writes audit entries in the micro-batch where they reach the warning threshold."""

    def __init__(self, published: Tables):
        self._next_audit_id = sanctions.next_suspension_audit_id(
            published["audit_trail"]
        )

    def of(
        self, batch: MicroBatch, totals_df: DataFrame, batch_time: datetime
    ) -> Outputs:
        """Build the suspension outputs.

        ``student`` is rewritten only if a student reaches the threshold between ``earlier_count`` and ``warning_count``.
        """
        to_suspend_df = totals_df.filter(
            lit(WARNINGS_TO_SUSPEND).between(
                col("earlier_count") + 1, col("warning_count")
            )
        )
        suspension_count = to_suspend_df.count()
        if not suspension_count:
            return {}
        audit_df = assign_ids(
            to_suspend_df, ["student_id"], self._next_audit_id
        ).select(
            "student_id",
            "id",
            *sanctions.build_suspension_audit_columns(
                col("last_warning_date"), batch_time
            ),
        )
        self._next_audit_id += suspension_count
        statuses_df = audit_df.select(
            col("student_id").alias("id"),
            lit(sanctions.SUSPENDED).alias("academic_status"),
        )
        return {
            "student": update_rows(batch.tables["student"], statuses_df),
            "audit_trail": Append(audit_df),
        }


class WarningProcessor:
    """Updates running warning totals for each micro-batch and suspends students who reach the threshold."""

    def __init__(self, inputs: Tables, published: Tables):
        self._statuses = select_with_key(
            inputs["student"], "student_id", "academic_status"
        )
        self._suspensions = SuspensionHandler(published)

    def __call__(self, batch: MicroBatch) -> Outputs:
        student_ids_df = batch.rows.select("student_id")
        previous_df = WARNING_TALLIES.merged(
            fetch_by_keys(batch.tables[WARNING_TALLIES.name], student_ids_df)
        )
        was_suspended = col("earlier_count") >= WARNINGS_TO_SUSPEND
        totals_df = materialize(
            _update_warning_tallies(previous_df, batch.rows)
            .join(fetch_by_keys(self._statuses, student_ids_df), "student_id")
            .withColumn(
                "old_status",
                when(was_suspended, col("old_status")).otherwise(
                    col("academic_status")
                ),
            )
        )
        suspended_df = totals_df.filter(
            col("warning_count") >= WARNINGS_TO_SUSPEND
        ).withColumns(
            {
                "new_status": lit(sanctions.SUSPENDED),
                "third_warning_date": element_at("first_dates", -1),
            }
        )
        return {
            **WARNING_TALLIES.upsert(batch, totals_df),
            **SUSPENDED_STUDENTS.upsert(batch, suspended_df),
            **self._suspensions.of(batch, totals_df, now()),
        }


class StandingProcessor:
    """Processes micro-batches of failed results and warnings, and warns or suspends students who reach a threshold."""

    def __init__(self, inputs: Tables, published: Tables, run_time: datetime | None):
        self._registration = inputs["registration"]
        self._students = select_with_key(inputs["student"], "student_id")
        self._next_warning_id = max(
            next_id(tables["student_warning"]) for tables in (inputs, published)
        )
        self._suspensions = SuspensionHandler(published)
        self._run_time = run_time

    def __call__(self, batch: MicroBatch) -> Outputs:
        batch_time = self._run_time or now()
        totals_df = materialize(self._tallies(batch, batch_time))
        outputs = {
            **STANDING_TALLIES.upsert(batch, totals_df),
            **self._suspensions.of(batch, totals_df, batch_time),
        }
        self._next_warning_id = max(self._next_warning_id, next_id(batch.rows))
        if new_warning_count := totals_df.filter("earns_warning").count():
            outputs |= sanctions.issue_warnings_from_id(
                totals_df.filter("earns_warning"), self._next_warning_id, batch_time
            )
            self._next_warning_id += new_warning_count
        return outputs

    def _tallies(self, batch: MicroBatch, batch_time: datetime) -> DataFrame:
        """Return updated totals for each student in the batch who exists in the ``student`` table."""
        warning_counts_df = batch.rows.groupBy("student_id").agg(
            count("warning_date").alias("warning_count"),
            F.max("warning_date").alias("last_warning_date"),
        )
        fail_counts_df = _count_fails_by_student(batch.rows, self._registration)
        batch_counts_df = materialize(
            warning_counts_df.unionByName(fail_counts_df, allowMissingColumns=True)
        )
        student_ids_df = batch_counts_df.select("student_id")
        previous_df = STANDING_TALLIES.merged(
            fetch_by_keys(batch.tables[STANDING_TALLIES.name], student_ids_df)
        ).selectExpr(
            "*", "fail_count AS earlier_fails", "warning_count AS earlier_count"
        )
        count_cols = ("fail_count", "warning_count", "earlier_fails", "earlier_count")
        should_warn = lit(FAILS_TO_WARN).between(
            col("earlier_fails") + 1, col("fail_count")
        )
        return (
            batch_counts_df.unionByName(previous_df, allowMissingColumns=True)
            .groupBy("student_id")
            .agg(
                *(zeroifnull(F.sum(name)).alias(name) for name in count_cols),
                F.max("last_warning_date").alias("last"),
            )
            .join(
                fetch_by_keys(self._students, student_ids_df), "student_id", "left_semi"
            )
            .withColumns(
                {
                    "earns_warning": should_warn,
                    "warning_count": col("warning_count") + should_warn.cast("int"),
                    "last_warning_date": greatest(
                        "last", when(should_warn, timestamp_literal_seconds(batch_time))
                    ),
                }
            )
        )


def _count_fails_by_student(
    failed_results_df: DataFrame, registration: DataFrame
) -> DataFrame:
    """Count failed results per student, pre-aggregating by registration to avoid join key skew."""
    counts_df = materialize(
        count_by(failed_results_df, "registration_id", "fail_count")
    )
    students_df = fetch_by_keys(
        select_with_key(registration, "registration_id", "student_id"),
        counts_df.select("registration_id"),
    )
    return (
        counts_df.join(students_df, "registration_id")
        .groupBy("student_id")
        .agg(F.sum("fail_count").alias("fail_count"))
    )


def _update_warning_tallies(totals_df: DataFrame, warnings_df: DataFrame) -> DataFrame:
    """Return updated totals for each student in ``warnings_df``, with the previous count as ``earlier_count``."""
    # Spark pushes the rank limit below the shuffle, so only the first few rows per student are shuffled.
    warning_rank = row_number().over(
        Window.partitionBy("student_id").orderBy("warning_date")
    )
    first_dates_df = (
        warnings_df.select("student_id", "warning_date", warning_rank.alias("place"))
        .filter(col("place") <= WARNINGS_TO_SUSPEND)
        .groupBy("student_id")
        .agg(collect_list("warning_date").alias("new_dates"))
    )
    sorted_dates = sort_array(concat(coalesce("first_dates", array()), "new_dates"))
    return (
        warnings_df.groupBy("student_id")
        .agg(count("*").alias("new_count"), F.max("warning_date").alias("new_last"))
        .join(first_dates_df, "student_id")
        .join(totals_df, "student_id", "left")
        .select(
            "student_id",
            "old_status",
            zeroifnull("warning_count").alias("earlier_count"),
            (zeroifnull("warning_count") + col("new_count")).alias("warning_count"),
            F.slice(sorted_dates, 1, WARNINGS_TO_SUSPEND).alias("first_dates"),
            greatest("last_warning_date", "new_last").alias("last_warning_date"),
        )
    )
