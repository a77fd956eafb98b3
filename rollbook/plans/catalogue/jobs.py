"""Entry points for the course catalogue jobs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.catalogue import demand, prerequisites
from rollbook.plans.registration.gate import (
    get_passed_prerequisites,
    get_ineligible_requests,
)
from rollbook.plans.results import get_passed_courses
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import open_tables


def prerequisite_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all direct and indirect prerequisites of every course, with their distance from it."""
    return prerequisites.compute_closure(open_tables(spark, input_dir)["course"])


def course_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each course's level, entry course and total prerequisite credit hours.

    A prerequisite chain is OPEN if it ends at a course with no prerequisite, BROKEN if it references an unknown
    course and CIRCULAR if it enters a cycle. Only an open chain has a level.
    """
    return prerequisites.compute_levels(open_tables(spark, input_dir)["course"])


def prerequisite_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find prerequisite cycles, which no new student can satisfy, and count the downstream courses they block."""
    return prerequisites.find_course_cycles(open_tables(spark, input_dir)["course"])


def remaining_prerequisites(spark: SparkSession, input_dir: str) -> DataFrame:
    """For each rejected request, count the student's remaining prerequisites and identify the first one to take."""
    tables = open_tables(spark, input_dir)
    passed = materialize(
        get_passed_courses(tables["registration"], tables["exam_results"])
    )
    ineligible = get_ineligible_requests(
        tables["register_changes"], tables["course"], passed
    )
    ineligible = materialize(ineligible.select("change_id", "student_id", "course_id"))
    return prerequisites.count_remaining_prerequisites(
        ineligible, tables["course"], passed
    )


def blocking_prerequisites(
    spark: SparkSession, input_dir: str, top: int = 20
) -> DataFrame:
    """Rank the prerequisites that cause the most rejected registration requests."""
    tables = open_tables(spark, input_dir)
    ineligible = get_ineligible_requests(
        tables["register_changes"], tables["course"], get_passed_prerequisites(tables)
    )
    return demand.rank_blocking_prerequisites(ineligible, top)


def unlocked_course_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate demand for each advanced course: students who passed its prerequisite but have not registered."""
    tables = open_tables(spark, input_dir)
    passed = get_passed_courses(tables["registration"], tables["exam_results"])
    return demand.compute_eligible_demand(
        tables["course"], tables["registration"], passed
    )


def course_pairs(spark: SparkSession, input_dir: str, min_shared: int = 5) -> DataFrame:
    """Find course pairs that share at least ``min_shared`` students, whose exams should be scheduled separately."""
    return demand.course_pairs(
        open_tables(spark, input_dir)["registration"], min_shared
    )
