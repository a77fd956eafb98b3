"""Prerequisite graph analysis. A course has at most one prerequisite, which may be missing or form a cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    min_by,
    when,
    zeroifnull,
)

from rollbook.functions.labels import first_matching_label
from rollbook.operators.graphs import (
    advance_nodes,
    find_cycle_members,
    follow_chains,
    transitive_closure,
)
from rollbook.operators.joins import select_with_key, lookup_join, with_exists_flag
from rollbook.sources.scratch import materialize


def compute_closure(course: DataFrame) -> DataFrame:
    """Return the transitive closure of prerequisites among existing courses, with the distance for each pair."""
    edges = _get_prerequisite_edges(course).join(
        select_with_key(course, "target"), "target", "left_semi"
    )
    return transitive_closure(edges).toDF("course_id", "required_course_id", "distance")


def compute_levels(course: DataFrame) -> DataFrame:
    """Classify each course's prerequisite chain as OPEN, BROKEN or CIRCULAR.

    The course level, entry course and prior credit hours are null unless the chain is OPEN.
    """
    hours = course.selectExpr("id AS target", "credit_hours")
    chains = follow_chains(
        _get_prerequisite_edges(course).join(hours, "target", "left"),
        weight=zeroifnull("credit_hours"),
    )
    endpoints = (
        select_with_key(course, "source")
        .join(chains, "source", "left")
        .withColumn("target", coalesce("target", "source"))
    )
    chain_end = first_matching_label(
        {"CIRCULAR": col("cycle_id").isNotNull(), "BROKEN": ~col("stored")},
        otherwise="OPEN",
    )
    is_open = chain_end == "OPEN"
    return with_exists_flag(endpoints, "target", course, "stored").select(
        col("source").alias("course_id"),
        chain_end.alias("chain_end"),
        when(is_open, zeroifnull("length").cast("int")).alias("course_level"),
        when(is_open, col("target")).alias("entry_course_id"),
        when(is_open, zeroifnull("weight")).alias("prior_credit_hours"),
    )


def find_course_cycles(course: DataFrame) -> DataFrame:
    """Return each course in a prerequisite cycle, with the number of downstream courses the cycle blocks."""
    return find_cycle_members(_get_prerequisite_edges(course)).selectExpr(
        "node AS course_id", "cycle_id", "cycle_length", "tail_count AS locked_count"
    )


def count_remaining_prerequisites(
    ineligible_requests: DataFrame, course: DataFrame, passed: DataFrame
) -> DataFrame:
    """Count each request's missing prerequisites back to the nearest passed course, and find the one to take first.

    ``start_course_id`` is null if the chain breaks or loops before reaching a passed course. To avoid expanding chains,
    candidate distances are derived from the positions of the requested and passed courses, then verified by advancing
    that far along the chain.
    """
    positions = materialize(_compute_chain_positions(course))
    requested = lookup_join(
        ineligible_requests.select("student_id", "course_id").distinct(),
        positions,
        "course_id",
        "inner",
    )
    passed_positions = lookup_join(passed, positions, "course_id", "inner").selectExpr(
        "student_id",
        "family",
        "course_id AS passed_id",
        "depth AS passed_depth",
        "turn AS passed_turn",
    )
    # Distances wrap around within a cycle; the distance from a course back to itself is the full cycle length.
    cycle_distance = expr(
        "IF(depth = 0, pmod(turn - passed_turn - 1, circle) + 1, pmod(turn - passed_turn, circle))"
    )
    distance = (
        col("depth")
        - col("passed_depth")
        + zeroifnull(when(col("passed_depth") == 0, cycle_distance))
    )
    candidates = requested.join(passed_positions, ["student_id", "family"]).select(
        "student_id",
        "course_id",
        "passed_id",
        col("course_id").alias("node"),
        (distance - 1).alias("steps"),
    )
    edges = _get_prerequisite_edges(course)
    reached_nodes = advance_nodes(candidates.filter("steps > 0"), edges)
    nearest_passes = (
        lookup_join(
            reached_nodes,
            edges.toDF("node", "passed_id"),
            ["node", "passed_id"],
            "inner",
        )
        .groupBy("student_id", "course_id")
        .agg(F.min("steps").alias("steps"), min_by("node", "steps").alias("node"))
    )
    return lookup_join(
        lookup_join(ineligible_requests, nearest_passes, ["student_id", "course_id"]),
        positions,
        "course_id",
    ).selectExpr(
        "change_id",
        "int(coalesce(steps, greatest(depth - 1, 0) + circle, depth)) AS missing_count",
        "coalesce(node, IF(is_open, family, NULL)) AS start_course_id",
    )


def _compute_chain_positions(course: DataFrame) -> DataFrame:
    """Return the position of each node in its prerequisite chain.

    ``depth`` is the distance to the chain's terminal node or cycle. ``family`` is the terminal id or the cycle's minimum
    id, and ``is_open`` is true if that is an existing course with no prerequisite. For chains that reach a cycle,
    ``circle`` is the cycle length and ``turn`` is the distance from the entry node to the cycle's minimum id.
    """
    edges = _get_prerequisite_edges(course)
    cycle_members = materialize(
        find_cycle_members(edges).selectExpr(
            "node AS source", "cycle_id", "cycle_length AS circle"
        )
    )
    acyclic_edges = lookup_join(
        edges, cycle_members, "source", found="on_circle"
    ).filter("NOT source <=> cycle_id")
    chains = follow_chains(acyclic_edges, ["on_circle"])
    cycle_offsets = lookup_join(
        cycle_members, chains.filter("on_circle").select("source", "length"), "source"
    ).selectExpr(
        "source AS target", "cycle_id", "circle", "coalesce(length, 0) AS turn"
    )
    nodes = edges.select(explode(array("source", "target")).alias("source")).distinct()
    depths = lookup_join(
        nodes,
        chains.filter("NOT on_circle").select("source", "target", "length"),
        "source",
    ).selectExpr(
        "source AS course_id",
        "coalesce(target, source) AS target",
        "coalesce(length, 0) AS depth",
    )
    entry_courses = course.filter("prerequisite_course_id IS NULL")
    return with_exists_flag(
        lookup_join(depths, cycle_offsets, "target"), "target", entry_courses, "is_open"
    ).selectExpr(
        "course_id",
        "coalesce(cycle_id, target) AS family",
        "depth",
        "is_open",
        "circle",
        "turn",
    )


def _get_prerequisite_edges(course: DataFrame) -> DataFrame:
    return course.selectExpr("id AS source", "prerequisite_course_id AS target").filter(
        "target IS NOT NULL"
    )
