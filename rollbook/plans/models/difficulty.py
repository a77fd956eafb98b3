"""Course difficulty estimation, adjusted for student ability."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, inline, lit, try_divide, zeroifnull

from rollbook.operators.rosters import (
    Block,
    PartitionedEnrolments,
    build_course_lists,
    packed_rosters,
)
from rollbook.operators.sizing import estimate_partition_count
from rollbook.plans.results import (
    ENROLMENT_KEY,
    filter_complete_registrations,
    join_results_to_registrations,
)
from rollbook.sources.scratch import materialize, materialize_with_metrics, release


def course_difficulty(
    exam_results: DataFrame, registration: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Return each course's raw mean score and its expected score for an average student.

    A score is modelled as the global mean plus a student effect and a course effect, fitted by least squares
    with an L2 ``penalty`` on the effects. Adjusted scores are within ``tolerance`` of the exact solution.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive.")
    num_partitions = estimate_partition_count(exam_results, registration)
    course_lists = build_course_lists(
        join_results_to_registrations(
            exam_results.filter("score IS NOT NULL"),
            filter_complete_registrations(registration),
            num_partitions,
        )
        .repartition(num_partitions, "student_id")
        .groupBy(ENROLMENT_KEY)
        .agg(count("*").alias("weight"), F.sum("score").alias("points"))
    )
    student_totals = (
        f"aggregate(taken.{name}, 0L, (a, b) -> a + b) AS student_{name}"
        for name in ("weight", "points")
    )
    enrolments = course_lists.selectExpr("taken", *student_totals).select(
        "student_weight", "student_points", inline("taken")
    )
    n = col("weight")
    student_n = col("student_weight")
    (global_mean,) = enrolments.agg(
        zeroifnull(try_divide(F.sum("points"), F.sum(n)))
    ).first()
    student_effect = (col("student_points") - student_n * global_mean) / (
        student_n + penalty
    )
    equations = materialize(
        enrolments.groupBy("course_id").agg(
            F.sum(n).alias("result_count"),
            (F.sum("points") / F.sum(n)).alias("mean_score"),
            F.sum(col("points") - n * global_mean - n * student_effect).alias(
                "residual"
            ),
            (penalty + F.sum(n * penalty / (student_n + penalty))).alias("dominance"),
        )
    )
    with packed_rosters(course_lists) as rosters:
        release(course_lists)
        course_effects = _solve_course_effects(rosters, equations, penalty, tolerance)
    return course_effects.select(
        "course_id",
        "result_count",
        "mean_score",
        (col("effect") + global_mean).alias("adjusted_score"),
    )


def _solve_course_effects(
    rosters: PartitionedEnrolments,
    equations: DataFrame,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for each course's ``effect`` by preconditioned conjugate gradient, with student effects eliminated.

    All vectors are columns of one per-course DataFrame, so each iteration sends only a few aggregates to the
    driver. Each equation is diagonally dominant by a margin of ``dominance``, so the error in any effect is
    bounded by the maximum ratio of absolute residual to dominance.
    """
    effect, residual, direction, matvec = map(
        col, ("effect", "residual", "direction", "image")
    )
    diagonal = col("result_count") + penalty
    state = equations.withColumns(
        {"effect": lit(0.0), "direction": residual / diagonal}
    )
    previous_state = equations
    while True:
        state, metrics = materialize_with_metrics(
            _with_coupling_term(rosters, state, penalty).select(
                *state.columns, (diagonal * direction - col("coupling")).alias("image")
            ),
            error=F.max(F.abs(residual) / col("dominance")),
            curvature=F.sum(direction * matvec),
            residual_norm=F.sum(residual * residual / diagonal),
            mixed=F.sum(residual * matvec / diagonal),
            image_norm=F.sum(matvec * matvec / diagonal),
        )
        release(previous_state)
        previous_state = state
        if metrics["error"] is None or metrics["error"] <= tolerance:
            return state
        alpha = metrics["residual_norm"] / metrics["curvature"]
        beta = (
            1
            - (2 * alpha * metrics["mixed"] - alpha**2 * metrics["image_norm"])
            / metrics["residual_norm"]
        )
        next_residual = residual - matvec * alpha
        state = state.withColumns(
            {
                "effect": effect + direction * alpha,
                "residual": next_residual,
                "direction": next_residual / diagonal + direction * beta,
            }
        ).drop("image")


def _with_coupling_term(
    rosters: PartitionedEnrolments, state: DataFrame, penalty: float
) -> DataFrame:
    """Add ``coupling``, the eliminated student effects' term in the matrix-vector product with ``direction``."""

    def compute_coupling(block: Block, direction: np.ndarray) -> np.ndarray:
        student_sums = np.bincount(
            block.student, block.weight * direction[block.course]
        )
        student_deltas = student_sums / (
            np.bincount(block.student, block.weight) + penalty
        )
        return np.add.reduceat(
            block.weight * student_deltas[block.student], block.starts
        )

    requests = state.selectExpr(
        "*", "0 AS topic", "0 AS place", "1 AS width", "direction AS value"
    )
    return rosters.exchange(requests, compute_coupling).select(
        *state.columns, get("answers", 0).alias("coupling")
    )
