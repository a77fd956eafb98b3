"""Test that streaming output matches batch output regardless of micro-batch boundaries, arrival order or restarts."""

import random
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import open_tables
from rollbook.jobs import JOBS
from rollbook.operators import joins
from rollbook.sources import publishing
from rollbook.sources.publishing import Append, OutputFolder
from rollbook.sources.schemas import BIGINT, struct
from rollbook.sources.tables import TableFiles, list_version_names, parse_version_number
from rollbook.streaming import corrections
from rollbook.streaming.keyed import KeyedTable
from rollbook.streaming.runner import (
    MAX_APPEND_FOLDERS,
    STATE_SETTINGS,
    MicroBatch,
    TriggerConfig,
    SourceRewrittenError,
    StreamRun,
)
from rollbook.streaming.standing import FAILING_STUDENTS
from tests.odd_records import NEW_YEAR
from tests.support import (
    SQL_STATEMENTS,
    assert_same_table,
    run_duckdb_query,
    create_dataframe,
    collect_sorted_rows,
    settings,
    write_exports,
    write_rows,
)

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)

FEEDS = {
    "stream_audit": "register_changes",
    "stream_eligibility": "register_changes",
    "stream_register_students": "register_changes",
    "stream_hourly_changes": "register_changes",
    "stream_failing_students": "exam_results",
    "stream_suspensions": "student_warning",
    "stream_student_standing": "exam_results",
    "stream_score_updates": "score_updates",
    "stream_mutual_waits": "session_snapshots",
}


def write_feed_file(source: str, feed: str, part: int, rows: list) -> None:
    """Add a file to a feed atomically by writing a hidden temporary file and renaming it."""
    temp_path = Path(source) / f"{feed}.parquet" / f".part-{part}.parquet"
    write_rows(temp_path, feed, rows)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


class InterruptedStreamRun:
    """Run a job on a shuffled feed in three files: process the first, then restart after each of two failures."""

    def __init__(self, spark, name: str, tables: dict[str, list], base_dir: Path):
        job, feed = JOBS[name], FEEDS[name]
        shuffled_rows = random.Random(1).sample(tables[feed], len(tables[feed]))
        self.source = write_exports(
            base_dir / "exports", **{**tables, feed: shuffled_rows[::3]}
        )
        self.out = str(base_dir / "out")
        self.early = job(spark, self.source, self.out).toArrow()
        for part in (1, 2):
            write_feed_file(self.source, feed, part, shuffled_rows[part::3])
        for error_message in ("just after publishing", "just before publishing"):
            with pytest.raises(StreamingQueryException, match=error_message):
                job(spark, self.source, self.out, TriggerConfig(files_per_batch=1))
        self.final = job(spark, self.source, self.out).toArrow()


@pytest.fixture(scope="module")
def interrupted(spark, odd_tables, tmp_path_factory):
    original_save_version = publishing.save_version
    failed_folders = set()

    def save_with_injected_failures(tables, folder, name, run):
        if parse_version_number(name) == 3 and folder not in failed_folders:
            failed_folders.add(folder)
            raise InterruptedError("just before publishing")
        original_save_version(tables, folder, name, run)
        if parse_version_number(name) == 2:
            raise InterruptedError("just after publishing")

    with (
        pytest.MonkeyPatch.context() as patch,
        settings(spark, {"spark.sql.shuffle.partitions": "2", **STATE_SETTINGS}),
        ThreadPoolExecutor(len(FEEDS)) as pool,
    ):
        patch.setattr(publishing, "save_version", save_with_injected_failures)
        return {
            name: pool.submit(
                InterruptedStreamRun,
                spark,
                name,
                odd_tables,
                tmp_path_factory.mktemp(name),
            )
            for name in FEEDS
        }


@pytest.mark.parametrize("name", sorted(FEEDS.keys() & SQL_STATEMENTS.keys()))
def test_interrupted_stream_matches_reference_sql(spark, interrupted, odd, name):
    run = interrupted[name].result()
    assert_same_table(run.final, run_duckdb_query(odd, SQL_STATEMENTS[name]))
    assert len(list_version_names(spark, run.out)) == 3


def test_registrations_audit_trail_and_rejections_stay_consistent(
    spark, interrupted, odd, odd_tables
):
    run = interrupted["stream_register_students"].result()
    expected_outcomes = collect_sorted_rows(
        run_duckdb_query(odd, SQL_STATEMENTS["register_students"])
    )
    accepted_rows = collect_sorted_rows(run.final)
    tables = open_tables(spark, run.out)
    assert [row[:3] for row in accepted_rows] == [
        row[:3] for row in expected_outcomes if row[3] == "ACCEPTED"
    ]
    assert collect_sorted_rows(run.early) and set(
        collect_sorted_rows(run.early)
    ) <= set(accepted_rows)

    existing_rows = odd_tables["registration"]
    inserted_rows = sorted(
        (id, student, course) for _, student, course, id in accepted_rows
    )
    assert [row[0] - existing_rows[-1][0] for row in inserted_rows] == list(
        range(1, len(inserted_rows) + 1)
    )
    assert collect_sorted_rows(tables["registration"]) == existing_rows + inserted_rows
    assert collect_sorted_rows(
        tables["audit_trail"], "id", "operation", "new_data"
    ) == [
        (
            id,
            "INSERTING",
            f"STUDENT ID = {'' if student is None else student} ,COURCE ID = {course}",
        )
        for id, (_, student, course) in enumerate(inserted_rows, 1)
    ]
    expected_rejections = [row[:4] for row in expected_outcomes if row[3] != "ACCEPTED"]
    assert [
        row[:4] for row in collect_sorted_rows(tables["refused_requests"])
    ] == expected_rejections


def test_each_suspended_student_is_audited_once(spark, interrupted, odd_tables):
    run = interrupted["stream_suspensions"].result()
    audit_df = spark.read.parquet(*open_tables(spark, run.out).paths("audit_trail"))
    assert collect_sorted_rows(audit_df, "student_id") == collect_sorted_rows(
        run.final, "student_id"
    )
    assert collect_sorted_rows(audit_df, "id", "table_name", "operation") == [
        (5 + offset, "Student", "UPDATE") for offset in range(run.final.num_rows)
    ]
    suspended_ids = set(run.final["student_id"].to_pylist())
    assert collect_sorted_rows(open_tables(spark, run.out)["student"]) == [
        (id, name, "Suspended" if id in suspended_ids else status, credits)
        for id, name, status, credits in odd_tables["student"]
    ]


def test_each_failing_student_is_warned_and_audited_once(
    spark, interrupted, odd_tables
):
    run = interrupted["stream_student_standing"].result()
    standing_rows = collect_sorted_rows(run.final, "id", "warned", "audited")
    tables = open_tables(spark, run.out)
    existing_warnings = odd_tables["student_warning"]
    warnings = collect_sorted_rows(tables["student_warning"])
    assert warnings[: len(existing_warnings)] == existing_warnings and len(
        {row[0] for row in warnings}
    ) == len(warnings)
    assert sorted(row[1] for row in warnings[len(existing_warnings) :]) == [
        id for id, warned, _ in standing_rows if warned
    ]
    assert all(
        re.fullmatch(r"fail in\d+course", row[2])
        for row in warnings[len(existing_warnings) :]
    )
    audit_df = spark.read.parquet(*tables.paths("audit_trail"))
    assert collect_sorted_rows(audit_df, "student_id") == [
        (id,) for id, _, audited in standing_rows if audited
    ]


def test_stream_does_not_reingest_its_own_warnings(spark, exports, out):
    source = exports(
        student=[(7, "S7", "Enrolled", 0)],
        registration=[(1, 7, 1)],
        exam_results=[(id, 1, 10, None, "FAIL") for id in range(3)],
    )
    JOBS["issue_warnings"](spark, source, out, MONDAY)
    for _ in range(2):
        assert collect_sorted_rows(
            JOBS["stream_student_standing"](spark, out, out)
        ) == [(7, "S7", "Enrolled", 0, 2, True, False)]
    JOBS["issue_warnings"](spark, out, out, TUESDAY)
    assert collect_sorted_rows(JOBS["stream_student_standing"](spark, out, out)) == [
        (7, "S7", "Suspended", 0, 3, True, True)
    ]
    assert collect_sorted_rows(open_tables(spark, out)["student_warning"], "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_suspension_stream_reads_published_warnings(spark, sample, out):
    JOBS["issue_warnings"](spark, sample, out, MONDAY)
    candidates = collect_sorted_rows(JOBS["suspension_candidates"](spark, out))
    assert len(candidates) > JOBS["suspension_candidates"](spark, sample).count()
    assert (
        collect_sorted_rows(
            JOBS["stream_suspensions"](spark, out),
            "student_id",
            "old_status",
            "last_warning_date",
        )
        == candidates
    )


def test_restart_processes_appended_rows_and_rejects_rewritten_source(
    spark, sample, tmp_path
):
    source = str(tmp_path / "the records, 2025")
    out = str(tmp_path / "out")
    job = JOBS["stream_failing_students"]
    JOBS["issue_warnings"](spark, sample, source, MONDAY)
    first_run_rows = collect_sorted_rows(job(spark, source, out))
    JOBS["load_exam_results"](spark, source, source, MONDAY)
    assert (
        first_run_rows
        != collect_sorted_rows(job(spark, source, out))
        == collect_sorted_rows(JOBS["failing_students"](spark, source))
    )

    JOBS["renumber_registrations"](spark, source, source, MONDAY)
    with pytest.raises(SourceRewrittenError):
        job(spark, source, out)
    assert collect_sorted_rows(job(spark, source)) == collect_sorted_rows(
        JOBS["failing_students"](spark, source)
    )


def test_batch_and_streamed_rows_share_one_audit_trail(
    spark, odd, odd_tables, exports, out
):
    changes = odd_tables["register_changes"]
    job = JOBS["stream_shared_audit_trail"]
    source = exports(**{**odd_tables, "register_changes": changes[::2]})
    first_run_rows = collect_sorted_rows(job(spark, source, out, NEW_YEAR))
    JOBS["compact_tables"](spark, out, out, NEW_YEAR)
    for part, rows in enumerate([changes[1::4], changes], 1):
        write_feed_file(source, "register_changes", part, rows)
    audit_rows = collect_sorted_rows(
        job(spark, source, out, NEW_YEAR, TriggerConfig(files_per_batch=1))
    )

    expected_suspensions = [
        row[1:]
        for row in collect_sorted_rows(
            run_duckdb_query(odd, SQL_STATEMENTS["suspension_audit"])
        )
    ]
    expected_stream_counts = Counter(
        row[1:]
        for row in collect_sorted_rows(
            run_duckdb_query(odd, SQL_STATEMENTS["stream_audit"])
        )
    )
    assert audit_rows[: len(expected_suspensions)] == expected_suspensions
    assert (
        Counter(row[1:] for row in audit_rows[len(expected_suspensions) :])
        == expected_stream_counts
    )
    assert set(first_run_rows) < set(audit_rows) and len(
        {row[0] for row in audit_rows}
    ) == len(audit_rows)
    JOBS["audit_register_changes"](spark, out, out, MONDAY)
    assert collect_sorted_rows(open_tables(spark, out)["audit_trail"]) == audit_rows


def test_append_folder_count_stays_bounded_across_many_micro_batches(
    spark, exports, out
):
    source = exports()
    for seq in range(1, 101):
        write_feed_file(source, "score_updates", seq, [(seq, 1, 1, 1)])
    run = StreamRun(spark, "copy", source, out, TriggerConfig(files_per_batch=1))
    folder_counts = []

    def append_batch(batch: MicroBatch):
        folder_counts.append(len(batch.tables.paths("copied")))
        return {"copied": Append(batch.rows)}

    updates_df = run.read("score_updates").select("seq")
    assert collect_sorted_rows(
        run.publish(updates_df, append_batch, {"copied": updates_df.schema})["copied"]
    ) == [(seq,) for seq in range(1, 101)]
    assert len(folder_counts) > 100 and max(folder_counts) == MAX_APPEND_FOLDERS


def test_compaction_drops_obsolete_corrections(spark, exports, out, monkeypatch):
    monkeypatch.setattr(corrections, "MAX_APPEND_FOLDERS", 1)
    monkeypatch.setattr(joins, "SMALL_BYTES", -1)
    source = exports(
        exam_results=[(1, 1, 10, None, None)],
        score_updates=[(5, 1, 1, 55), (8, 2, 1, 88)],
    )
    JOBS["stream_score_updates"](spark, source, out)
    write_feed_file(source, "score_updates", 1, [(5, 1, 1, 55), (9, 2, None, 0)])
    assert collect_sorted_rows(JOBS["stream_score_updates"](spark, source, out)) == [
        (1, 10, 55, 5)
    ]
    assert collect_sorted_rows(open_tables(spark, out)["candidate_updates"], "seq") == [
        (5,)
    ]


def test_late_invalid_row_rolls_back_its_update_batch(spark, exports, out):
    source = exports(
        exam_results=[(1, 1, 10, None, None), (2, 1, 20, None, None)],
        score_updates=[(5, 1, 1, 55), (8, 2, 1, 88), (9, 2, 2, 99)],
    )
    job = JOBS["stream_score_updates"]
    assert collect_sorted_rows(job(spark, source, out)) == [
        (1, 10, 88, 8),
        (2, 20, 99, 9),
    ]
    write_feed_file(source, "score_updates", 1, [(7, 2, 404, 0), (3, 3, 1, 33)])
    assert collect_sorted_rows(job(spark, source, out)) == [(1, 10, 55, 5)]


def test_mutual_wait_alert_is_emitted_once_after_both_rows_arrive(spark, exports, out):
    session_a, session_b = (
        (1, datetime(2024, 12, 2), sid, 1, "ACTIVE", None, 3 - sid) for sid in (1, 2)
    )
    source = exports()
    job = JOBS["stream_mutual_waits"]
    alert_counts = []
    for part, rows in enumerate(
        [[session_a], [session_a, session_b, session_b], [session_b, session_a]], 1
    ):
        write_feed_file(source, "session_snapshots", part, rows)
        alert_counts.append(job(spark, source, out).count())
    assert alert_counts == [0, 1, 1]


def test_follow_mode_processes_files_added_while_running(spark, exports, out):
    source = exports(registration=[(1, 7, 1)], exam_results=[(1, 1, 10, None, "FAIL")])

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while not list_version_names(spark, out, version):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            JOBS["stream_failing_students"],
            spark,
            source,
            out,
            TriggerConfig(follow_seconds=1),
        )
        try:
            wait_for_version(1)
            write_feed_file(source, "exam_results", 1, [(2, 1, 20, None, "FAIL")])
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(FAILING_STUDENTS.read(open_tables(spark, out))) == [
        (7, 2)
    ]


def test_stream_without_files_returns_no_rows_and_preserves_session_config(
    spark, tmp_path
):
    (tmp_path / "register_changes.parquet").mkdir()
    assert JOBS["stream_hourly_changes"](spark, str(tmp_path)).isEmpty()
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_keyed_table_is_compacted_before_exceeding_max_revisions(spark, exports, out):
    table = KeyedTable(
        "counts", ["key"], struct(key=BIGINT, value=BIGINT), max_revisions=2
    )
    tables = open_tables(spark, exports()).with_files(
        {"counts": TableFiles((), table.declaration["counts"])}
    )
    output_folder = OutputFolder(spark, "job", out)
    for batch_id, changed_rows in enumerate(
        [[(1, 1), (2, 1), (None, 1)], [(1, 2)], [(None, 3)], [(1, None)]]
    ):
        batch = MicroBatch(
            batch_id,
            create_dataframe(spark, changed_rows, "key bigint, value bigint"),
            tables,
        )
        tables = output_folder.publish(
            {"batch": str(batch_id)}, tables, table.upsert(batch, batch.rows)
        )
        assert len(tables.paths("counts")) <= 2
    assert collect_sorted_rows(table.read(tables)) == [(None, 3), (1, None), (2, 1)]
