"""Course demand, eligibility and co-enrolment metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    posexplode,
    sort_array,
    struct,
)

from rollbook.operators.joins import count_by, select_with_key, lookup_join
from rollbook.operators.overlap import find_overlapping_sets
from rollbook.plans.results import get_distinct_enrolments


def compute_eligible_demand(
    course: DataFrame, registration: DataFrame, passed: DataFrame
) -> DataFrame:
    """For each course with a prerequisite, count the students who passed it and how many have not yet registered.

    The unregistered count is the difference of two counts, which avoids joining the students of a common
    prerequisite to every course that requires it.
    """
    dependent_courses = select_with_key(
        course, "course_id", "prerequisite_course_id"
    ).filter("prerequisite_course_id IS NOT NULL")
    passed = passed.withColumnRenamed("course_id", "prerequisite_course_id")
    registered = get_distinct_enrolments(registration).join(
        dependent_courses, "course_id"
    )
    registered = lookup_join(
        registered, passed, ["student_id", "prerequisite_course_id"], "left_semi"
    )
    return (
        lookup_join(
            dependent_courses,
            count_by(passed, "prerequisite_course_id", "eligible_count"),
            "prerequisite_course_id",
        )
        .join(count_by(registered, "course_id", "registered"), "course_id", "left")
        .fillna(0, ["eligible_count", "registered"])
        .selectExpr(
            *dependent_courses.columns,
            "eligible_count",
            "eligible_count - registered AS unregistered_count"
        )
    )


def rank_blocking_prerequisites(ineligible_requests: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` prerequisites by number of rejected requests, with their rank as ``place``."""
    top_prerequisites = (
        ineligible_requests.groupBy("prerequisite_course_id")
        .agg(
            count("*").alias("request_count"),
            count_distinct("student_id").alias("student_count"),
            count_distinct("course_id").alias("course_count"),
        )
        .orderBy(desc("request_count"), "prerequisite_course_id")
        .limit(top)
    )
    ranked = top_prerequisites.agg(
        sort_array(collect_list(struct(-col("request_count"), "*"))).alias("leaders")
    )
    return ranked.select(posexplode("leaders")).selectExpr(
        "col.prerequisite_course_id",
        "pos + 1 AS place",
        "col.request_count",
        "col.student_count",
        "col.course_count",
    )


def course_pairs(registration: DataFrame, min_shared: int) -> DataFrame:
    """Return course pairs that share at least ``min_shared`` students, with their Jaccard similarity as ``overlap``."""
    enrolments = get_distinct_enrolments(registration)
    pairs = find_overlapping_sets(
        enrolments.selectExpr("course_id AS set", "student_id AS member"),
        min_shared,
        with_sizes=True,
    )
    pairs = pairs.toDF("course_a", "course_b", "shared_count", "size_a", "size_b")
    return pairs.selectExpr(
        "course_a",
        "course_b",
        "shared_count",
        "shared_count / (size_a + size_b - shared_count) AS overlap",
    )
