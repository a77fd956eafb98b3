"""Tests that the jobs produce physical plans that scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rollbook import open_tables
from rollbook.jobs import JOBS
from rollbook.operators import joins, sizing
from rollbook.sources.scratch import materialize
from rollbook.streaming.runner import MicroBatch
from rollbook.streaming.standing import count_fails
from tests.support import (
    SQL_STATEMENTS,
    assert_same_table,
    run_duckdb_query,
    create_dataframe,
    collect_sorted_rows,
    settings,
)

LAZY_JOBS = [
    "eligibility_check",
    "failing_students",
    "suspension_candidates",
    "batch_update_outcomes",
    "course_report_totals",
    "course_rankings",
    "student_transcripts",
    "daily_enrolment_changes",
    "check_foreign_keys",
    "prerequisite_violations",
    "unlocked_course_demand",
    "blocking_sessions",
    "wait_episodes",
    "sql_letter_grade",
    "sql_course_report",
]
WRITING_JOBS = [
    "register_students",
    "drop_registrations",
    "audit_register_changes",
    "batch_update_scores",
    "post_and_grade_results",
    "close_term",
    "all_course_reports",
    "load_students",
    "renumber_registrations",
]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write, with automatic broadcast joins disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield plans


@pytest.fixture
def plan(spark, small_sample, capsys):
    def explain(name: str) -> str:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[name](spark, small_sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_lazy_jobs_avoid_python_udfs_cross_joins_forced_broadcasts_and_single_partitions(
    plan, name
):
    assert (
        re.findall("EvalPython|Cartesian|Broadcast|SinglePartition", plan(name)) == []
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("failing_students", r"Equal\w+\(status,FAIL\)"),
        ("eligibility_check", r"Equal\w+\(status,PASS\)"),
        ("eligibility_check", r"EqualTo\(op,INSERT\)"),
        ("sql_course_report", r"EqualTo\(course_id,3\)"),
        ("blocked_sessions", r"IsNotNull\(blocking_session\)"),
        ("privileges_of", r"EqualTo\(username,MANAGER\)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert re.search(f"PushedFilters: .*{pushed}", plan(name))


def test_unused_columns_are_pruned(plan):
    assert sorted(re.findall("ReadSchema: (.*)", plan("failing_students"))) == [
        "struct<id:bigint,student_id:bigint>",
        "struct<registration_id:bigint,status:string>",
    ]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("result_conflicts", 0), ("mutual_waits", 1), ("failing_students", 3)],
)
def test_plan_has_expected_shuffle_count(plan, name, shuffles):
    assert len(re.findall(r"\) Exchange", plan(name))) == shuffles


@pytest.mark.parametrize("name", ["course_rankings", "department_results_rollup"])
def test_join_shared_by_two_branches_is_computed_once(
    spark, small_sample, capsys, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = JOBS[name](spark, small_sample)
        result_df.toArrow()
        result_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[registration_id", final_plan)) == 1


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_writes_avoid_python_udfs_cross_joins_forced_broadcasts_and_single_partitions(
    spark, small_sample, written_plans, name
):
    JOBS[name](spark, small_sample)
    assert (
        written_plans
        and re.findall(
            "EvalPython|Cartesian|Broadcast|SinglePartition", "".join(written_plans)
        )
        == []
    )


@pytest.mark.parametrize(
    ("name", "work"),
    [
        ("all_course_reports", "/exam_results.parquet"),
        ("audit_register_changes", "AS new_data"),
    ],
)
def test_writing_job_runs_most_expensive_step_once(
    spark, small_sample, written_plans, name, work
):
    JOBS[name](spark, small_sample)
    assert "".join(written_plans).count(work) == 1


def test_all_course_reports_writes_details_once_and_prunes_columns_for_totals(
    spark, small_sample, written_plans
):
    JOBS["all_course_reports"](spark, small_sample)
    details_plan, totals_plan = written_plans
    assert "AS line#" in details_plan
    assert sorted(re.findall("ReadSchema: (.*)", totals_plan)) == [
        "struct<course_id:bigint,status:string>",
        "struct<id:bigint>",
    ]


def test_change_feed_validation_scans_each_large_table_once_and_sorts_once(
    spark, small_sample, written_plans
):
    JOBS["apply_register_changes"](spark, small_sample)
    (rewrite_plan,) = (plan for plan in written_plans if "AS origin#" in plan)
    other_plans = "".join(plan for plan in written_plans if plan != rewrite_plan)
    assert [
        other_plans.count(marker)
        for marker in ("/registration.parquet", "/exam_results.parquet", "rangepart")
    ] == [1, 1, 1]


def test_fetch_by_keys_pushes_small_key_set_down_to_large_table_scan(
    spark, small_sample, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    registration_df = open_tables(spark, small_sample)["registration"]
    keys = [*registration_df.select("id").take(20), (None,), (-1,)]
    assert (
        joins.fetch_by_keys(
            registration_df, create_dataframe(spark, keys * 2, "id bigint")
        ).count()
        == 20
    )
    (plan,) = written_plans
    assert "PushedFilters: [In(id" in plan and "Exchange" not in plan


def test_micro_batch_with_hot_key_is_preaggregated_and_avoids_table_shuffle(
    spark, small_sample, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_BYTES", 0)
    tables = open_tables(spark, small_sample)
    id, student_id, _ = tables["registration"].first()
    batch = MicroBatch(
        0, create_dataframe(spark, [(id,)] * 5000, "registration_id bigint"), tables
    )
    counts_df = materialize(
        count_fails(tables["registration"], batch)["failing_students"].rows
    )
    assert collect_sorted_rows(counts_df, "student_id", "fail_count") == [
        (student_id, 5000)
    ]
    aggregate_plan, fetch_plan, join_plan = written_plans
    assert (
        "partial_count" in aggregate_plan
        and "Exchange" not in fetch_plan
        and "registration.parquet" not in join_plan
    )


def test_timetable_iterations_do_not_rejoin_enrolments(
    spark, small_sample, written_plans
):
    JOBS["plan_exam_timetable"](spark, small_sample, tolerance=1.0, patience=2)
    iteration_plans = [plan for plan in written_plans if "AS clashing#" in plan]
    assert (
        len(iteration_plans) == 3
        and re.findall("student_id|Join", "".join(iteration_plans)) == []
    )


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the size thresholds so the small sample needs more than the session's two shuffle partitions."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 6000)
    monkeypatch.setattr(sizing, "SMALL_BYTES", 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def min_shuffle_partitions(plan: str, *keys: str) -> int:
    """Return the smallest partition count among shuffles whose first partitioning key is in ``keys``."""
    return min(
        map(
            int,
            re.findall(rf"hashpartitioning\((?:{'|'.join(keys)})#[^)]*, (\d+)\)", plan),
        )
    )


def test_transcripts_scale_partitions_for_large_tables_without_sorting(
    spark, small_sample, plan, small_tasks
):
    physical_plan = plan("student_transcripts")
    assert (
        min_shuffle_partitions(physical_plan, "id", "registration_id", "student_id") > 2
        and "Sort" not in physical_plan
    )
    expected = run_duckdb_query(small_sample, SQL_STATEMENTS["student_transcripts"])
    assert_same_table(JOBS["student_transcripts"](spark, small_sample), expected)


def test_rollup_scales_partitions_for_large_tables_without_grouping_by_student(
    spark, small_sample, plan, small_tasks
):
    physical_plan = plan("department_results_rollup")
    assert min_shuffle_partitions(physical_plan, "registration_id", "student_id") > 2
    assert re.findall("Keys .*student_id", physical_plan) == []
    expected = run_duckdb_query(
        small_sample, SQL_STATEMENTS["department_results_rollup"]
    )
    assert_same_table(JOBS["department_results_rollup"](spark, small_sample), expected)


def test_difficulty_model_iterations_do_not_rejoin_results(
    spark, small_sample, written_plans
):
    JOBS["course_difficulty"](spark, small_sample, tolerance=1.0)
    iteration_plans = [plan for plan in written_plans if "AS image#" in plan]
    assert (
        len(iteration_plans) > 1
        and re.findall("student_id|Join", "".join(iteration_plans)) == []
    )


def test_exam_clashes_repartitions_large_tables_before_aggregating(
    spark, small_sample, plan, small_tasks
):
    assert min_shuffle_partitions(plan("exam_clashes"), "student_id") > 2
    assert_same_table(
        JOBS["exam_clashes"](spark, small_sample),
        run_duckdb_query(small_sample, SQL_STATEMENTS["exam_clashes"]),
    )


def test_course_pairs_shuffles_registrations_once(plan, written_plans):
    physical_plan = plan("course_pairs")
    (materialized_plan,) = written_plans
    assert (
        materialized_plan.count("Exchange") == 1
        and "registration.parquet" not in physical_plan
    )


def test_course_pairs_scales_partitions_for_large_tables(
    spark, small_sample, plan, small_tasks
):
    assert min_shuffle_partitions(plan("course_pairs"), "member") > 2
    assert_same_table(
        JOBS["course_pairs"](spark, small_sample),
        run_duckdb_query(small_sample, SQL_STATEMENTS["course_pairs"]),
    )


@pytest.mark.parametrize("name", ["match_applicants", "match_duplicate_students"])
def test_fuzzy_match_keys_are_shuffled_without_stored_names(plan, name):
    shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(key#", plan(name)
    )
    assert (
        len(shuffle_inputs) == 2
        and re.findall("stored_words|first|students", "".join(shuffle_inputs)) == []
    )


def test_quarantine_orphans_scales_partitions_for_large_tables(
    spark, small_sample, written_plans, small_tasks
):
    JOBS["quarantine_orphans"](spark, small_sample)
    assert (
        min_shuffle_partitions("".join(written_plans), "registration_id", "student_id")
        > 2
    )
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
