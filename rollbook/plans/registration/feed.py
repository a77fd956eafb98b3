"""Reports on the registration change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, zeroifnull

from rollbook.functions.clock import seconds_between
from rollbook.operators.joins import count_by
from rollbook.operators.ordering import OrderedGroups, RunningAggregate
from rollbook.plans.registration.gate import get_submitted_changes


def compute_daily_enrolment(changes: DataFrame, registration: DataFrame) -> DataFrame:
    """Return daily insert and delete counts per course, with the projected enrolment if all were accepted."""
    dated_changes = get_submitted_changes(
        changes.filter("course_id IS NOT NULL AND change_ts IS NOT NULL"),
        "INSERT",
        "DELETE",
    )
    daily_counts = dated_changes.groupBy(
        "course_id", col("change_ts").cast("date").alias("change_day")
    ).agg(
        count_if(col("op") == "INSERT").alias("insert_count"),
        count_if(col("op") == "DELETE").alias("delete_count"),
    )
    # Pre-aggregation limits the window to one row per day, regardless of the course's change volume.
    cumulative_net_change = F.sum(col("insert_count") - col("delete_count")).over(
        Window.partitionBy("course_id").orderBy("change_day")
    )
    return daily_counts.join(
        count_by(registration, "course_id", "stored"), "course_id", "left"
    ).select(
        *daily_counts.columns,
        (zeroifnull("stored") + cumulative_net_change).alias("projected_count")
    )


def build_delivery_report(changes: DataFrame) -> DataFrame:
    """Return each change's delivery count and its lag behind the latest timestamp among preceding changes."""
    deliveries = changes.groupBy("change_id", "change_ts").agg(
        count("*").alias("delivery_count")
    )
    arrival_order = OrderedGroups(changes, [], "change_id")
    deliveries = arrival_order.with_running(
        deliveries, latest_ts=RunningAggregate(F.max, col("change_ts"))
    )
    lag = seconds_between(col("change_ts"), greatest("latest_ts", "change_ts"))
    return deliveries.select("change_id", "delivery_count", lag.alias("lag_seconds"))
