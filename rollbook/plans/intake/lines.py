"""Filters and validation outcome codes for intake lines."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rollbook.sources.schemas import TableSpec

ACCEPTED = "ACCEPTED"
MISSING_VALUE = "MISSING_VALUE"
TOO_LONG = "TOO_LONG"
BAD_DATE = "BAD_DATE"
BAD_NUMBER = "BAD_NUMBER"
DUPLICATE_KEY = "DUPLICATE_KEY"
NOT_FOUND = "NOT_FOUND"
STILL_IN_USE = "STILL_IN_USE"
COURSE_NOT_FOUND = "COURSE_NOT_FOUND"
PREREQUISITE_NOT_FOUND = "PREREQUISITE_NOT_FOUND"
PROFESSOR_NOT_FOUND = "PROFESSOR_NOT_FOUND"
REGISTRATION_NOT_FOUND = "REGISTRATION_NOT_FOUND"
STUDENT_NOT_FOUND = "STUDENT_NOT_FOUND"


def matches_target(spec: TableSpec, *ops: str) -> Column:
    """Return whether a line targets the given table with one of ``ops``. Table name and operation must match exactly."""
    return (col("target_table") == spec.name) & col("op").isin(*ops)


def get_uploaded_lines(
    intake_rows: DataFrame, condition: Column, columns: Iterable[str]
) -> DataFrame:
    """Select ``line_id``, ``load_id`` and ``columns`` from lines matching ``condition``, deduplicating redeliveries."""
    return (
        intake_rows.filter(condition).select("line_id", "load_id", *columns).distinct()
    )


def is_accepted() -> Column:
    return col("outcome") == ACCEPTED
