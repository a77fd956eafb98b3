"""Lock wait analysis over server session snapshots. A ``sid`` uniquely identifies a session within a snapshot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lag,
    least,
    lit,
    when,
)

from rollbook.functions.clock import seconds_between, timestamp_literal
from rollbook.operators.graphs import find_cycle_members, follow_chains
from rollbook.operators.joins import lookup_join

SNAPSHOT_KEY = ["server_id", "snapshot_ts"]

# Sids are reused, so the serial number is also needed to identify a session across snapshots.
SESSION_KEY = ["server_id", "sid", "serial_no"]


def get_blocked_sessions(snapshots: DataFrame) -> DataFrame:
    """Return the distinct snapshot rows of blocked sessions."""
    return snapshots.filter("blocking_session IS NOT NULL").distinct()


def get_blocking_sessions(snapshots: DataFrame) -> DataFrame:
    """Return each blocking sid per snapshot, with its waiter count and its session details if available."""
    waiter_counts = (
        _get_wait_edges(snapshots)
        .groupBy(*SNAPSHOT_KEY, col("target").alias("sid"))
        .agg(count("*").alias("waiter_count"))
    )
    # Few sessions are blockers, so filter down to them before deduplicating.
    blocker_details = (
        lookup_join(snapshots, waiter_counts, [*SNAPSHOT_KEY, "sid"], "left_semi")
        .distinct()
        .selectExpr(
            *SNAPSHOT_KEY,
            "sid",
            "serial_no",
            "status",
            "username",
            "blocking_session IS NOT NULL AS is_waiting",
        )
    )
    return waiter_counts.join(blocker_details, [*SNAPSHOT_KEY, "sid"], "left")


def mutual_waits(snapshots: DataFrame) -> DataFrame:
    """Return pairs of sessions that block each other, with their usernames.

    Both rows of a pair share a grouping key, which avoids a self-join, so ``snapshots`` may be a streaming DataFrame.
    """
    lower_sid = least("sid", "blocking_session")
    higher_sid = greatest("sid", "blocking_session")
    is_lower = col("sid") < col("blocking_session")
    return (
        snapshots.filter("blocking_session <> sid")
        .groupBy(*SNAPSHOT_KEY, lower_sid.alias("sid_a"), higher_sid.alias("sid_b"))
        .agg(
            F.max(when(is_lower, col("username"))).alias("username_a"),
            F.max(when(~is_lower, col("username"))).alias("username_b"),
            (F.min("sid") < F.max("sid")).alias("both_wait"),
        )
        .filter("both_wait")
        .drop("both_wait")
    )


def find_root_blockers(snapshots: DataFrame) -> DataFrame:
    """Return each blocked session with its root blocker's sid, or null if the wait chain leads to a deadlock."""
    return follow_chains(_get_wait_edges(snapshots), SNAPSHOT_KEY).selectExpr(
        *SNAPSHOT_KEY,
        "source AS sid",
        "CASE WHEN cycle_id IS NULL THEN target END AS root_sid",
        "CASE WHEN cycle_id IS NULL THEN int(length) END AS chain_length",
        "cycle_id IS NOT NULL AS deadlocked",
    )


def find_deadlocks(snapshots: DataFrame) -> DataFrame:
    """Return the sessions that are part of a cycle in the wait-for graph."""
    return find_cycle_members(_get_wait_edges(snapshots), SNAPSHOT_KEY).selectExpr(
        *SNAPSHOT_KEY, "node AS sid", "cycle_id", "cycle_length"
    )


def wait_episodes(snapshots: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Group each blocked session's observations into wait episodes, splitting on gaps over ``max_gap_seconds``.

    Timestamps are bucketed into intervals of ``max_gap_seconds``. An episode cannot split within a bucket, so the
    gap detection window only processes one row per bucket, regardless of how often the session was observed.
    """
    if max_gap_seconds < 1:
        raise ValueError("The gap must be at least one second.")
    time_bucket = floor(
        seconds_between(timestamp_literal(datetime.min), col("snapshot_ts"))
        / max_gap_seconds
    )
    bucketed_waits = (
        get_blocked_sessions(
            snapshots.select(*SESSION_KEY, "snapshot_ts", "blocking_session")
        )
        .groupBy(*SESSION_KEY, time_bucket.alias("slot"), "blocking_session")
        .agg(
            F.min("snapshot_ts").alias("first"),
            F.max("snapshot_ts").alias("last"),
            count("*").alias("sightings"),
        )
    )
    bucket_window = Window.partitionBy(SESSION_KEY).orderBy("slot")
    is_within_gap = col("first") - lag("last").over(bucket_window) <= lit(
        timedelta(seconds=max_gap_seconds)
    )
    episodes = (
        bucketed_waits.groupBy(*SESSION_KEY, "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opens", when(is_within_gap, None).otherwise(col("first")))
        .select(
            *SESSION_KEY, "slot", F.max("opens").over(bucket_window).alias("start_ts")
        )
    )
    return (
        bucketed_waits.join(episodes, [*SESSION_KEY, "slot"])
        .groupBy(*SESSION_KEY, "start_ts")
        .agg(
            F.max("last").alias("end_ts"),
            F.sum("sightings").alias("sighting_count"),
            count_distinct("blocking_session").alias("blocker_count"),
        )
    )


def _get_wait_edges(snapshots: DataFrame) -> DataFrame:
    """Return the edges of the wait-for graph, from each blocked session to its blocker."""
    return get_blocked_sessions(
        snapshots.select(*SNAPSHOT_KEY, "sid", "blocking_session")
    ).toDF(*SNAPSHOT_KEY, "source", "target")
