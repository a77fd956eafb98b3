"""Next-course recommendations based on course-to-course transitions in enrolment histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from rollbook.operators.joins import select_with_key, lookup_join
from rollbook.operators.ordering import (
    OrderedGroups,
    RunningAggregate,
    assign_ids,
    nearest,
)
from rollbook.plans.results import ENROLMENT_KEY, filter_complete_registrations
from rollbook.sources.scratch import materialize

# Weight of a transition that skips one course, relative to 1 for a direct transition.
SKIP_WEIGHT = 0.25

# Weight of the successors of a student's second-to-last course, relative to 1 for those of the last course.
PREVIOUS_WEIGHT = 0.4

# Down-weights the successors of courses with few enrolments.
SMOOTHING = 2.0

# Maximum array length per row. Longer lists and histories span more rows without changing the result.
PAGE = 32

# Identifies a ranked list: either the successors of one course, or all courses by popularity.
LIST_KEY = ["popular", "leader_id"]


def recommend(
    registration: DataFrame, course: DataFrame, count: int, hold_out: bool
) -> DataFrame:
    """Recommend up to ``count`` courses that each student has not taken, ranked by ``place``.

    A course is scored by its highest weighted share among the successors of the student's last two courses, with
    popular courses as a fallback. With ``hold_out``, only students with three or more courses get recommendations,
    and their latest course is excluded from training so that it can be used for evaluation.
    """
    history = materialize(_build_enrolment_history(registration, course, hold_out))
    eligible_history = history.filter("advised")
    candidates = _generate_candidates(
        eligible_history, *_build_ranked_lists(history, course), count
    )
    rank_window = Window.partitionBy("student_id").orderBy(desc("worth"), "course_id")
    return (
        candidates.groupBy(ENROLMENT_KEY)
        .agg(F.max("worth").alias("worth"))
        .join(eligible_history.filter(col("age") >= PAGE), ENROLMENT_KEY, "left_anti")
        .select(
            "student_id", row_number().over(rank_window).alias("place"), "course_id"
        )
        .filter(col("place") <= count)
    )


def _build_enrolment_history(
    registration: DataFrame, course: DataFrame, hold_out: bool
) -> DataFrame:
    """Return the training enrolments, each with the student's two preceding courses.

    ``taken`` counts the student's courses up to and including this one, and ``age`` counts those after it.
    """
    enrolments = materialize(
        lookup_join(
            filter_complete_registrations(registration),
            select_with_key(course, "course_id"),
            "course_id",
            "left_semi",
        )
        .groupBy(ENROLMENT_KEY)
        .agg(F.min("id").alias("first_id"))
    )
    student_groups = OrderedGroups(enrolments, ["student_id"], "first_id")
    history = student_groups.with_running(
        enrolments,
        later=RunningAggregate(F.sum, lit(1), after=True),
        earlier=RunningAggregate(F.sum, lit(1)),
        one_back=RunningAggregate(nearest, col("course_id")),
    )
    history = student_groups.with_running(
        history, two_back=RunningAggregate(nearest, col("one_back"))
    )
    taken_count = zeroifnull("earlier") + 1
    later_count = zeroifnull("later")
    has_holdout = lit(hold_out) & (taken_count + later_count >= 3)
    return history.select(
        *ENROLMENT_KEY,
        "one_back",
        "two_back",
        taken_count.alias("taken"),
        (later_count - has_holdout.cast("int")).alias("age"),
        (has_holdout | lit(not hold_out)).alias("advised"),
    ).filter("age >= 0")


def _build_ranked_lists(
    history: DataFrame, course: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each list's ``length``, and the lists paginated into ``courses`` and ``shares`` arrays in rank order."""
    contributions = history.select(
        "course_id",
        _explode_weighted_lists(col("one_back"), col("two_back"), SKIP_WEIGHT),
    ).dropna()
    default_weights = course.selectExpr(
        "id AS course_id", "true AS popular", "0L AS leader_id", "0D AS weight"
    )
    weights = (
        contributions.unionByName(default_weights)
        .groupBy(*LIST_KEY, "course_id")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = assign_ids(
        weights, [*LIST_KEY, desc("weight"), "course_id"], name="position"
    )
    list_stats = weights.groupBy(LIST_KEY).agg(
        F.min("position").alias("first"),
        F.sum("weight").alias("total"),
        F.count("*").alias("length"),
    )
    entry = struct(
        "position",
        "course_id",
        (col("weight") / (col("total") + SMOOTHING)).alias("share"),
    )
    pages = (
        lookup_join(weights, list_stats, LIST_KEY)
        .groupBy(*LIST_KEY, expr(f"(position - first) DIV {PAGE}").alias("page"))
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .selectExpr(
            *LIST_KEY, "page", "entries.course_id AS courses", "entries.share AS shares"
        )
    )
    return list_stats.select(*LIST_KEY, "length"), pages


def _generate_candidates(
    history: DataFrame, lengths: DataFrame, pages: DataFrame, count: int
) -> DataFrame:
    """Return each student's candidate courses, scored by ``worth``. Older courses they took may still be included.

    Each course already taken excludes at most one entry per list, so entries beyond ``depth`` can be pruned.
    The popularity fallback is skipped if the student's last course has at least ``depth`` successors.
    """
    students = (
        history.filter(col("age") < PAGE)
        .groupBy("student_id")
        .agg(
            collect_list("course_id").alias("recent"),
            (F.max("taken") + count).alias("depth"),
            min_by("course_id", "age").alias("last"),
            min_by("one_back", "age").alias("before_last"),
        )
    )
    page_requests = (
        lookup_join(
            students,
            lengths.filter("NOT popular").selectExpr("leader_id AS last", "length"),
            "last",
        )
        .select(
            "*",
            _explode_weighted_lists(col("last"), col("before_last"), PREVIOUS_WEIGHT),
        )
        .filter("NOT popular OR coalesce(length, 0) < depth")
        .withColumn("page", expr(f"explode(sequence(0L, (depth - 1) DIV {PAGE}))"))
    )
    limit_per_page = least(col("depth") - size("recent"), lit(PAGE)).cast("int")
    return (
        lookup_join(page_requests, pages, [*LIST_KEY, "page"], "inner")
        .withColumn(
            "course_id",
            explode(F.slice(array_except("courses", "recent"), 1, limit_per_page)),
        )
        .selectExpr(
            *ENROLMENT_KEY,
            "weight * shares[array_position(courses, course_id) - 1] - int(popular) AS worth",
        )
    )


def _explode_weighted_lists(
    last_course: Column, previous_course: Column, previous_weight: float
) -> Column:
    """Explode into three list keys, each with a ``weight``: two successor lists and the popularity list."""

    def build_entry(is_popular: bool, source_course: Column, weight: float) -> Column:
        return struct(
            lit(is_popular).alias("popular"),
            source_course.alias("leader_id"),
            lit(weight).alias("weight"),
        )

    return inline(
        array(
            build_entry(False, last_course, 1.0),
            build_entry(False, previous_course, previous_weight),
            build_entry(True, lit(0), 1.0),
        )
    )
