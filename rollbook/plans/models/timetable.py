"""Exam rescheduling within each exam period to reduce same-day clashes.

All papers are evaluated in parallel. Applying every improving move would put a cohort's papers on the same
free day, so each paper moves with a probability proportional to its gain. This follows selfish load balancing
(Berenbrink et al., SODA 2006). Random draws are derived from hashes, so the result is deterministic.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    datediff,
    get,
    greatest,
    lit,
    make_dt_interval,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rollbook.operators.changes import union_all
from rollbook.operators.rosters import (
    Block,
    PartitionedEnrolments,
    build_course_lists,
    packed_rosters,
)
from rollbook.operators.sizing import estimate_partition_count
from rollbook.plans.results import get_distinct_enrolments
from rollbook.sources.scratch import materialize, materialize_with_metrics, release

# A longer gap between exam days starts a new exam period.
MAX_GAP_WITHIN_PERIOD = timedelta(days=7)

# Probability of moving a paper when the move would resolve all of its clashes.
MOVE_PROBABILITY = 0.7

# Exams that share this key are duplicates. They are treated as one paper and rescheduled together.
PAPER_KEY = ["course_id", "exam_date", "exam_type"]
OFFERING_KEY = ["course_id", "period"]


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop at zero clashes, or when the relative improvement over ``patience`` iterations is at most ``tolerance``."""

    tolerance: float
    patience: int

    def __post_init__(self) -> None:
        if self.tolerance < 0 or self.patience < 1:
            raise ValueError(
                "The search needs a tolerance of at least 0 and a patience of at least 1."
            )

    def reached(self, clash_history: Sequence[int]) -> bool:
        baseline = clash_history[: -self.patience]
        return min(clash_history) == 0 or (
            len(baseline) > 0
            and min(clash_history) >= (1 - self.tolerance) * min(baseline)
        )


def plan_timetable(
    exam: DataFrame,
    registration: DataFrame,
    course: DataFrame,
    stopping_criteria: StoppingCriteria,
) -> DataFrame:
    """Return each exam with a ``proposed_date`` and its number of clashing students before and after rescheduling.

    An exam keeps its time of day and moves only to existing exam days in its period. Each period uses its
    best plan across all iterations, which is never worse than its current timetable.
    """
    calendar = _build_exam_calendar(exam)
    papers, metrics = materialize_with_metrics(
        exam.filter("course_id IS NOT NULL")
        .groupBy(PAPER_KEY)
        .agg(F.min("id").alias("paper_id"))
        .join(calendar, col("exam_date").cast("date") == col("day")),
        choices=zeroifnull(F.sum("slot_count")),
    )
    enrolments = get_distinct_enrolments(
        registration.repartition(estimate_partition_count(registration), "student_id")
    )
    course_lists = build_course_lists(enrolments.withColumn("weight", lit(1)))
    with packed_rosters(course_lists, metrics["choices"]) as rosters:
        release(course_lists)
        best_slots = _optimize_slots(papers, rosters, stopping_criteria)
    assignments = best_slots.join(
        calendar.selectExpr("period", "slot", "day AS proposed_day"), ["period", "slot"]
    ).join(papers.select("paper_id", "day", *PAPER_KEY), "paper_id")
    date_offset = make_dt_interval(zeroifnull(datediff("proposed_day", "day")))
    return (
        exam.join(assignments, PAPER_KEY, "left")
        .join(
            course.selectExpr("id AS course_id", "name AS course_name"),
            "course_id",
            "left",
        )
        .select(
            col("id").alias("exam_id"),
            "course_id",
            "course_name",
            "exam_type",
            "exam_date",
            (col("exam_date") + date_offset).alias("proposed_date"),
            *(
                zeroifnull(name).alias(name)
                for name in ("clashing_students_before", "clashing_students_after")
            ),
        )
    )


def _build_exam_calendar(exam: DataFrame) -> DataFrame:
    """Assign each exam ``day`` to a ``period`` and a ``slot`` within it.

    Collecting the distinct days to the driver is safe: their count is bounded by the date range, not the exam count.
    """
    periods: list[list[date]] = []
    for (day,) in sorted(
        exam.select(col("exam_date").cast("date")).distinct().collect()
    ):
        if not periods or day - periods[-1][-1] > MAX_GAP_WITHIN_PERIOD:
            periods.append([])
        periods[-1].append(day)
    slots = [
        {"day": day, "period": period, "slot": slot, "slot_count": len(days)}
        for period, days in enumerate(periods)
        for slot, day in enumerate(days)
    ]
    schema = pa.schema(
        {
            "day": pa.date32(),
            "period": pa.int32(),
            "slot": pa.int32(),
            "slot_count": pa.int32(),
        }
    )
    return exam.sparkSession.createDataFrame(pa.Table.from_pylist(slots, schema))


def _optimize_slots(
    papers: DataFrame,
    rosters: PartitionedEnrolments,
    stopping_criteria: StoppingCriteria,
) -> DataFrame:
    """Return each paper's ``slot`` from its period's best iteration, with its initial and resulting clash counts.

    Only one total per period is collected to the driver, and only the latest iteration stays materialized.
    """
    tracking_cols = "0L AS at_first", "0L AS at_best", "slot AS best_slot"
    plan = papers.selectExpr(
        "paper_id", *OFFERING_KEY, "slot", "slot_count", "0 AS sweep", *tracking_cols
    )
    should_move = _should_move(col("offer.gain"))
    clash_history: dict[int, list[int]] = defaultdict(list)
    converged_plans, previous_plan = [], plan
    while True:
        evaluated_plan = _evaluate_plan(plan, rosters)
        release(previous_plan)
        clash_totals = dict(evaluated_plan.groupBy("period").sum("clashing").collect())
        has_improved = col("period").isin(
            [
                period
                for period in clash_totals
                if all(
                    clash_totals[period] < previous
                    for previous in clash_history[period]
                )
            ]
        )
        for period, total in clash_totals.items():
            clash_history[period].append(total)
        active_periods = [
            period
            for period in clash_totals
            if not stopping_criteria.reached(clash_history[period])
        ]

        plan = evaluated_plan.withColumns(
            {
                "at_first": when(col("sweep") == 0, col("clashing")).otherwise(
                    col("at_first")
                ),
                "at_best": when(has_improved, col("clashing")).otherwise(
                    col("at_best")
                ),
                "best_slot": when(has_improved, col("slot")).otherwise(
                    col("best_slot")
                ),
                "slot": when(should_move, col("offer.slot")).otherwise(col("slot")),
                "sweep": col("sweep") + 1,
            }
        ).select(plan.columns)
        is_active = col("period").isin(active_periods)
        if not active_periods:
            return union_all([*converged_plans, plan]).selectExpr(
                "paper_id",
                "period",
                "best_slot AS slot",
                "at_first AS clashing_students_before",
                "at_best AS clashing_students_after",
            )
        if len(active_periods) < len(clash_totals):
            converged_plans.append(materialize(plan.filter(~is_active)))
            plan = plan.filter(is_active)
        previous_plan = evaluated_plan


def _evaluate_plan(plan: DataFrame, rosters: PartitionedEnrolments) -> DataFrame:
    """Materialize the plan with each paper's count of ``clashing`` students and a proposed move (``offer``).

    Each course's paper counts per slot are sent to the enrolment partitions, which count its students with another
    paper in each slot. This is linear in the enrolments, and avoids shuffling them or comparing papers pairwise.
    """

    def count_clashes(block: Block, paper_counts: np.ndarray) -> np.ndarray:
        own_paper_counts = paper_counts.take(block.course)
        course_counts = np.bincount(
            block.student.compress(own_paper_counts > 0),
            minlength=block.student.max() + 1,
        )
        # If the course has exactly one paper in the slot, its students clash only if they also have another paper there.
        has_clash = np.minimum(course_counts, 2).astype(np.int8).take(block.student) > (
            own_paper_counts == 1
        )
        return np.add.reduceat(has_clash, block.starts, dtype=np.int32)

    requests = plan.selectExpr(
        "*", "period AS topic", "slot AS place", "slot_count AS width", "1 AS value"
    )
    evaluated_plan = rosters.exchange(requests, count_clashes).withColumnsRenamed(
        {"vector": "papers", "answers": "clashes"}
    )
    return materialize(
        evaluated_plan.select(
            *plan.columns, get("clashes", "slot").alias("clashing"), _propose_move()
        )
    )


def _propose_move() -> Column:
    """Propose a target ``slot``, biased towards the best, with the fraction of clashes it would remove as ``gain``.

    Returns null if the paper would not move in this iteration even to the best slot.
    """
    current_clashes = get("clashes", "slot")

    def compute_gain(clash_count: Column) -> Column:
        return (current_clashes - clash_count) / greatest(current_clashes, lit(1))

    def score_slot(clash_count: Column, slot: Column) -> Column:
        # Sharing a slot with another paper of the same course would cause a clash for every student.
        gain = when(get("papers", slot) == 0, compute_gain(clash_count)).otherwise(0.0)
        return struct(
            (gain * sqrt(_deterministic_random(slot))).alias("appeal"),
            gain.alias("gain"),
            slot.alias("slot"),
        )

    return when(
        _should_move(compute_gain(array_min("clashes"))),
        array_max(transform("clashes", score_slot)),
    ).alias("offer")


def _should_move(gain: Column) -> Column:
    return _deterministic_random(lit(-1)) < MOVE_PROBABILITY * gain


def _deterministic_random(salt: Column) -> Column:
    """Return a pseudorandom number in [0, 1) derived from the paper, iteration and ``salt``."""
    return pmod(xxhash64("paper_id", "sweep", salt), lit(1 << 24)) / (1 << 24)
