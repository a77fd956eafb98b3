"""Atomic batches of score corrections. A batch is rolled back if any of its updates references a missing result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, lit, max_by, when

from rollbook.functions.grades import PASS_MARK, letter_grade
from rollbook.operators.changes import update_rows
from rollbook.operators.constraints import with_error
from rollbook.operators.joins import lookup_join, filter_by_keys
from rollbook.operators.ordering import OrderedGroups, RunningAggregate
from rollbook.plans.results import join_results_to_registrations
from rollbook.sources.publishing import Outputs
from rollbook.sources.scratch import materialize

# Messages reported to the submitter: the error for an unmatched update, and the batch statuses.
UPDATE_ERROR = "error in update"
COMMITTED = "committed successfully"
ROLLED_BACK = "We are rolling back"


def check_updates(
    score_updates: DataFrame, exam_results: DataFrame, *result_exprs: str
) -> DataFrame:
    """Deduplicate updates by ``seq``, adding a ``found`` flag and the given SQL expressions over the matching result."""
    referenced_results = filter_by_keys(
        exam_results, score_updates.selectExpr("result_id AS id")
    )
    result_lookup = referenced_results.selectExpr("id AS result_id", *result_exprs)
    return lookup_join(
        score_updates.dropDuplicates(["seq"]), result_lookup, "result_id", found="found"
    )


def get_failed_batches(checked_updates: DataFrame) -> DataFrame:
    return checked_updates.filter("NOT found").select("batch_id").distinct()


def get_committed_updates(checked_updates: DataFrame) -> DataFrame:
    return lookup_join(
        checked_updates, get_failed_batches(checked_updates), "batch_id", "left_anti"
    )


def get_latest_updates(updates: DataFrame, *result_columns: str) -> DataFrame:
    """Return the ``score`` and ``applied_seq`` of the latest update for each result."""
    return updates.groupBy("result_id", *result_columns).agg(
        max_by("score", "seq").alias("score"), F.max("seq").alias("applied_seq")
    )


def batch_outcomes(checked_updates: DataFrame) -> DataFrame:
    """Return each batch's commit status and first unmatched update, if any."""
    is_unmatched = ~col("found")
    is_committed = count_if(is_unmatched) == 0
    return checked_updates.groupBy("batch_id").agg(
        count("*").alias("update_count"),
        count_if(is_unmatched).alias("missing_count"),
        F.min(when(is_unmatched, col("seq"))).alias("first_missing_seq"),
        is_committed.alias("committed"),
        when(is_committed, COMMITTED).otherwise(ROLLED_BACK).alias("message"),
    )


def apply_batches(exam_results: DataFrame, score_updates: DataFrame) -> Outputs:
    """Apply committed corrections, recording the ``applied_seq`` that set each score. Letter grades are unchanged."""
    checked_updates = materialize(check_updates(score_updates, exam_results))
    latest_updates = get_latest_updates(
        get_committed_updates(checked_updates)
    ).withColumnRenamed("result_id", "id")
    rolled_back = lookup_join(
        checked_updates, get_failed_batches(checked_updates), "batch_id", "left_semi"
    )
    return {
        "exam_results": update_rows(exam_results, latest_updates),
        "batch_outcomes": batch_outcomes(checked_updates),
        "rolled_back_updates": with_error(
            rolled_back, ~col("found"), UPDATE_ERROR
        ).drop("found"),
    }


def compute_impact_by_course(
    exam_results: DataFrame, score_updates: DataFrame, registration: DataFrame
) -> DataFrame:
    """Summarize how the committed corrections would change each course's scores and letter grades."""
    checked_updates = materialize(
        check_updates(
            score_updates, exam_results, "registration_id", "score AS old_score"
        )
    )
    latest_updates = get_latest_updates(
        get_committed_updates(checked_updates), "registration_id", "old_score"
    )
    old_score = col("old_score")
    new_score = col("score")
    return (
        join_results_to_registrations(latest_updates, registration)
        .groupBy("course_id")
        .agg(
            count("*").alias("corrected_count"),
            count_if(letter_grade(old_score) != letter_grade(new_score)).alias(
                "letter_change_count"
            ),
            count_if((old_score < PASS_MARK) & (new_score >= PASS_MARK)).alias(
                "lifted_count"
            ),
            avg(new_score.cast("bigint") - old_score).alias("mean_shift"),
        )
    )


def build_score_history(exam_results: DataFrame, score_updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each corrected score.

    Each version is valid from ``from_seq`` up to ``to_seq``. Version 0 is the score stored before the corrections.
    """
    checked_updates = materialize(
        check_updates(score_updates, exam_results, "score AS old_score")
    )
    updates = OrderedGroups(checked_updates, ["result_id"], "seq").with_running(
        get_committed_updates(checked_updates),
        earlier=RunningAggregate(F.sum, lit(1)),
        next_seq=RunningAggregate(F.min, col("seq"), after=True),
    )
    # The first update of each result also emits version 0, the score it replaces.
    versions = expr("""inline(array(
            (0 AS version_no, old_score AS score, NULL AS from_seq, seq AS to_seq),
            (int(coalesce(earlier, 0) + 1) AS version_no, score, seq AS from_seq, next_seq AS to_seq)
        ))""")
    return (
        updates.select("result_id", "earlier", versions)
        .filter("version_no > 0 OR earlier IS NULL")
        .drop("earlier")
    )
