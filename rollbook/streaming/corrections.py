"""Streaming score corrections.

Correction batches have no end marker, so an invalid row may arrive after the batch's valid rows have been applied.
All candidate updates are therefore retained, and a result's score is recomputed whenever one of its
batches fails. Periodic compaction deduplicates the candidates, drops failed batches and sorts by ``result_id``,
so a small micro-batch reads only the row groups it needs.
"""

from pyspark.sql import DataFrame

from rollbook.operators.joins import fetch_by_keys, lookup_join
from rollbook.plans.grading import corrections
from rollbook.sources.publishing import Append, Output, Outputs
from rollbook.sources.schemas import BIGINT, INT, struct
from rollbook.sources.scratch import materialize
from rollbook.streaming.keyed import KeyedTable
from rollbook.streaming.runner import MAX_APPEND_FOLDERS, MicroBatch

# A null applied_seq marks a result whose corrections have all been rolled back.
CORRECTED_SCORES = KeyedTable(
    "corrected_scores",
    ["result_id"],
    struct(result_id=BIGINT, old_score=INT, new_score=INT, applied_seq=BIGINT),
    shown="applied_seq IS NOT NULL",
)
CORRECTION_TABLES = {
    **CORRECTED_SCORES.declaration,
    "candidate_updates": struct(
        seq=BIGINT, batch_id=BIGINT, result_id=BIGINT, old_score=INT, score=INT
    ),
    "failed_batches": struct(batch_id=BIGINT),
}


def correct_scores(exam_results: DataFrame, batch: MicroBatch) -> Outputs:
    """Apply a micro-batch of score updates. Redelivered updates do not change the scores."""
    stored_updates = batch.tables["candidate_updates"]
    previously_failed = batch.tables["failed_batches"]
    updates = materialize(batch.rows)
    updates = lookup_join(
        updates,
        fetch_by_keys(previously_failed, updates.select("batch_id")),
        "batch_id",
        "left_anti",
    )
    results = fetch_by_keys(
        exam_results.select("id", "score"), updates.selectExpr("result_id AS id")
    )
    checked_updates = materialize(
        corrections.check_updates(updates, results, "score AS old_score")
    )
    newly_failed = corrections.get_failed_batches(checked_updates)
    new_updates = corrections.get_committed_updates(checked_updates).select(
        stored_updates.columns
    )

    rolled_back = fetch_by_keys(
        stored_updates.select("batch_id", "result_id"), newly_failed
    )
    affected_ids = materialize(
        new_updates.select("result_id")
        .union(rolled_back.select("result_id"))
        .distinct()
    )
    prior_updates = fetch_by_keys(stored_updates, affected_ids)
    failed_batches = fetch_by_keys(
        previously_failed, prior_updates.select("batch_id")
    ).union(newly_failed)
    candidates = new_updates.unionByName(
        lookup_join(prior_updates, failed_batches, "batch_id", "left_anti")
    )
    scores = affected_ids.join(
        corrections.get_latest_updates(candidates, "old_score"), "result_id", "left"
    )
    return {
        **CORRECTED_SCORES.upsert(
            batch, scores.withColumnRenamed("score", "new_score")
        ),
        "candidate_updates": _retain_candidate_updates(
            batch, new_updates, newly_failed
        ),
        "failed_batches": Append(newly_failed),
    }


def _retain_candidate_updates(
    batch: MicroBatch, new_updates: DataFrame, newly_failed: DataFrame
) -> Output:
    if len(batch.tables.paths("candidate_updates")) < MAX_APPEND_FOLDERS:
        return Append(new_updates.sortWithinPartitions("result_id"))
    updates = batch.tables["candidate_updates"].unionByName(new_updates)
    valid_updates = lookup_join(
        updates,
        batch.tables["failed_batches"].union(newly_failed),
        "batch_id",
        "left_anti",
    )
    return valid_updates.select(new_updates.columns).distinct().orderBy("result_id")
