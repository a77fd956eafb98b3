"""Timestamp helpers, independent of the session time zone. Stored timestamps are timezone-naive UTC."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval

# Batch jobs never read the system clock, so a restart writes the same output as the first attempt. This is the
# placeholder run time for dry runs; a run that publishes to a caller-supplied directory needs an explicit run time.
DRY_RUN_TIME = datetime(2025, 1, 1)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC for storage. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def format_timestamp(timestamp: datetime) -> str:
    """A moment to the microsecond, such as ``2025-01-01 00:00:00.000000``."""
    return as_utc(timestamp).isoformat(" ", "microseconds")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with microsecond precision."""
    return lit(format_timestamp(timestamp)).cast("timestamp_ntz")


def timestamp_literal_seconds(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal truncated to seconds, matching the precision of stored dates."""
    return timestamp_literal(timestamp.replace(microsecond=0))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")
