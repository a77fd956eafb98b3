"""Read-only data quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.quality import pending, stored
from rollbook.sources.tables import open_tables


def check_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find uploaded student and course ids that already exist, are duplicated or are missing."""
    return pending.find_primary_key_violations(open_tables(spark, input_dir))


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find null or empty values in the required columns of uploaded rows."""
    return pending.find_missing_values(open_tables(spark, input_dir)["intake_rows"])


def check_lengths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find uploaded strings that exceed their column's UTF-8 byte limit."""
    return pending.find_length_violations(open_tables(spark, input_dir)["intake_rows"])


def rows_affected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stored rows that each pending update or delete would affect, across all three feeds."""
    return pending.keyed_change_targets(open_tables(spark, input_dir))


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored rows that reference a missing parent row, across all declared foreign keys."""
    return stored.find_orphaned_keys(open_tables(spark, input_dir))


def constraint_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared key, not-null and length constraint."""
    return stored.constraint_summary(open_tables(spark, input_dir))


def duplicate_registrations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students registered more than once for a course, and count the removable duplicates."""
    tables = open_tables(spark, input_dir)
    return stored.find_duplicate_registrations(
        tables["registration"], tables["exam_results"]
    )


def prerequisite_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find stored registrations that would fail the prerequisite check, since updates and bulk loads bypass it."""
    tables = open_tables(spark, input_dir)
    return stored.prerequisite_violations(
        tables["registration"], tables["course"], tables["exam_results"]
    )


def result_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find results with an inconsistent score, letter grade and status, before they are graded or trigger warnings."""
    return stored.result_conflicts(open_tables(spark, input_dir)["exam_results"])


def standing_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students whose status conflicts with their warnings, or is a misspelled suspension that no job recognizes."""
    tables = open_tables(spark, input_dir)
    return stored.find_standing_conflicts(tables["student"], tables["student_warning"])
