"""Tests that publishing is atomic and idempotent, and never modifies the inputs."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from rollbook import open_tables
from rollbook.plans.grading.jobs import apply_grades
from rollbook.plans.standing.jobs import (
    failing_students,
    issue_warnings,
    repeated_standing_runs,
)
from rollbook.plans.warehouse.jobs import (
    bootstrap_tables,
    compact_tables,
    quarantine_orphans,
    renumber_registrations,
)
from rollbook.sources.files import SharedPath
from rollbook.sources.publishing import (
    Append,
    ConcurrentPublishError,
    Run,
    StaleInputError,
)
from rollbook.sources.schemas import STORED_TABLES
from rollbook.sources.scratch import materialize, release, scratch_scope
from rollbook.sources.tables import SchemaMismatchError, list_version_names
from rollbook.streaming.jobs import stream_register_students
from tests.support import create_dataframe, collect_sorted_rows

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
FAILED_TWICE_RECORDS = {
    "registration": [(1, 1, 1)],
    "exam_results": [(1, 1, 10, None, "FAIL"), (2, 1, 10, None, "FAIL")],
}


def read_folder_contents(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def create_registration_df(spark, id):
    return create_dataframe(
        spark, [(id, 1, 1)], "id bigint, student_id bigint, course_id bigint"
    )


def test_failed_write_publishes_nothing_and_retry_succeeds(spark, exports, out):
    source = exports(registration=[(1, 1, 1)])
    original_contents = read_folder_contents(source)
    append = Append(create_registration_df(spark, 2))
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("int").alias("value")
    )
    with pytest.raises(PySparkException, match="disk full"):
        Run(spark, "job", source, out, MONDAY).publish(
            {"registration": append, "other": failing_df}
        )
    assert list_version_names(spark, out) == []

    retry = Run(spark, "job", source, out, MONDAY)
    assert not retry.finished
    retry.publish({"registration": append, "other": spark.range(1)})
    assert collect_sorted_rows(open_tables(spark, out)["registration"], "id") == [
        (1,),
        (2,),
    ]
    assert read_folder_contents(source) == original_contents


def test_run_is_identified_by_job_input_time_and_options(spark, exports, out):
    source = exports()
    Run(spark, "job", source, out, MONDAY, size=1).publish({})
    assert Run(spark, "job", f"file://{source}/", out, MONDAY, size=1).finished
    assert not Run(spark, "job", source, out, TUESDAY, size=1).finished
    assert not Run(spark, "job", source, out, MONDAY, size=2).finished
    assert not Run(spark, "job", out, out, MONDAY, size=1).finished
    assert not Run(spark, "ob", source, out, MONDAY, size=1).finished


def test_old_versions_stay_readable_and_unchanged_tables_carry_over(
    spark, exports, out
):
    source = exports(registration=[(1, 1, 1)], professor=[(1, "P1", "Law")])
    Run(spark, "job", source, out, MONDAY).publish(
        {"registration": Append(create_registration_df(spark, 2))}
    )
    Run(spark, "job", out, out, TUESDAY).publish(
        {"registration": create_registration_df(spark, 3)}
    )
    assert collect_sorted_rows(
        open_tables(spark, out, version=1)["registration"], "id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(open_tables(spark, out)["registration"], "id") == [(3,)]
    assert collect_sorted_rows(open_tables(spark, out)["professor"]) == [
        (1, "P1", "Law")
    ]
    with pytest.raises(FileNotFoundError):
        open_tables(spark, out, version=3)


def test_concurrent_publish_fails_instead_of_overwriting(spark, exports, out):
    source = exports()
    slower_run = Run(spark, "slower", source, out, MONDAY)
    Run(spark, "faster", source, out, MONDAY).publish({})
    with pytest.raises(ConcurrentPublishError):
        slower_run.publish({})


def test_materialize_writes_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        file.startswith(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


def test_release_deletes_only_materialized_intermediate_tables(spark, exports):
    stored_df = open_tables(spark, exports(registration=[(1, 1, 1)]))["registration"]
    retained_df = materialize(stored_df)
    released_df = materialize(stored_df)
    files = released_df.inputFiles()
    release(stored_df, retained_df.select("id"), released_df, released_df)
    assert not any(SharedPath(spark, file).exists() for file in files)
    assert (
        collect_sorted_rows(retained_df)
        == collect_sorted_rows(stored_df)
        == [(1, 1, 1)]
    )


def test_data_materialized_at_explicit_path_is_not_released_or_overwritten(spark, out):
    with scratch_scope(spark):
        retained_df = materialize(spark.range(2), keep_at=out)
        release(retained_df)
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        materialize(spark.range(5), keep_at=out)
    assert collect_sorted_rows(retained_df) == [(0,), (1,)]


def test_stale_input_is_rejected_but_rerun_is_idempotent(spark, exports, out):
    source = exports(**FAILED_TWICE_RECORDS)
    warnings = collect_sorted_rows(issue_warnings(spark, source, out, MONDAY))
    original_contents = read_folder_contents(out)
    for job, run_time in [(apply_grades, MONDAY), (issue_warnings, TUESDAY)]:
        with pytest.raises(StaleInputError):
            job(spark, source, out, run_time)
    with pytest.raises(StaleInputError):
        stream_register_students(spark, source, out)
    assert collect_sorted_rows(issue_warnings(spark, source, out, MONDAY)) == warnings
    assert read_folder_contents(out) == original_contents

    apply_grades(spark, out, out, MONDAY)
    assert open_tables(spark, out)["student_warning"].count() == 1


@pytest.mark.parametrize("job", [issue_warnings, repeated_standing_runs])
def test_persistent_output_requires_run_time(spark, exports, out, job):
    with pytest.raises(ValueError, match="run_time"):
        job(spark, exports(), out)


def test_scratch_scope_deletes_only_its_own_intermediate_data(spark):
    retained_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = materialize(spark.range(3)).inputFiles()
    assert not any(SharedPath(spark, file).exists() for file in files)
    assert retained_df.count() == 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (issue_warnings, "registration"),
        (failing_students, "registration"),
        (stream_register_students, "registration"),
        (stream_register_students, "register_changes"),
    ],
)
def test_missing_column_raises_instead_of_reading_as_null(spark, exports, job, table):
    source = exports()
    file = f"{source}/{table}.parquet/part-0.parquet"
    pq.write_table(pq.read_table(file).drop_columns("course_id"), file)
    with pytest.raises(
        SchemaMismatchError, match="course_id should be bigint but is missing"
    ):
        job(spark, source)


def test_bootstrap_creates_views_and_resets_tables(spark, exports, out):
    source = exports(**FAILED_TWICE_RECORDS)
    first_result = collect_sorted_rows(bootstrap_tables(spark, source, out))
    assert issue_warnings(spark, out, out, MONDAY).count() == 1
    assert collect_sorted_rows(bootstrap_tables(spark, source, out)) == first_result
    assert {spec.name: spark.table(spec.name).dtypes for spec in STORED_TABLES} == {
        spec.name: [
            (column.name, column.dataType.simpleString()) for column in spec.schema
        ]
        for spec in STORED_TABLES
    }
    assert spark.sql("SELECT * FROM student_warning").isEmpty()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"id": [1], "name": ["P1"]}, "department should be string but is missing"),
        (
            {"id": ["1"], "name": ["P1"], "department": ["Law"]},
            "id should be bigint but is string",
        ),
    ],
)
def test_bootstrap_rejects_export_with_mismatched_schema(
    spark, exports, out, columns, complaint
):
    source = exports()
    pq.write_table(pa.table(columns), f"{source}/professor.parquet/part-0.parquet")
    with pytest.raises(SchemaMismatchError, match=complaint):
        bootstrap_tables(spark, source, out)
    assert list_version_names(spark, out) == []


def test_compaction_preserves_rows_and_references_no_old_files(spark, exports, out):
    source = exports(registration=[(1, 1, 1)])
    Run(spark, "job", source, out, MONDAY).publish(
        {"registration": Append(create_registration_df(spark, 2))}
    )
    assert ("registration", 2, 2) in collect_sorted_rows(
        compact_tables(spark, out, out, MONDAY)
    )
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["registration"], "id") == [(1,), (2,)]
    assert all(
        ["/compact_tables-" in path for path in tables.paths(spec.name)] == [True]
        for spec in STORED_TABLES
    )


def test_renumbering_updates_foreign_keys_in_exam_results(spark, exports, out):
    source = exports(
        registration=[(70, 1, 1), (4, 2, 1), (2**40, None, 2)],
        exam_results=[
            {"id": id, "registration_id": key}
            for id, key in enumerate([70, 70, 2**40, 10, None])
        ],
    )
    assert collect_sorted_rows(
        renumber_registrations(spark, source, out, MONDAY, start=10, step=5)
    ) == [
        (4, 10, 0),
        (70, 15, 2),
        (2**40, 20, 1),
    ]
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["registration"]) == [
        (10, 2, 1),
        (15, 1, 1),
        (20, None, 2),
    ]
    assert collect_sorted_rows(tables["exam_results"], "id", "registration_id") == list(
        enumerate([15, 15, 20, None, None])
    )


def test_quarantine_orphans_cascades_to_dependents_and_is_idempotent(
    spark, exports, out
):
    prerequisite_by_course = {1: None, 2: 404, 3: 2, 4: 5, 5: 4, 6: 7, 7: 6}
    source = exports(
        student=[(1, "S1", "Enrolled", 0)],
        course=[
            (id, f"C{id}", 3, prerequisite, 404 if id == 6 else None)
            for id, prerequisite in prerequisite_by_course.items()
        ],
        registration=[(1, 1, 3), (2, 404, 3), (3, None, 4)],
        exam_results=[(1, 1, 55, None, "PASS"), (2, 3, 66, None, "PASS")],
    )
    assert collect_sorted_rows(quarantine_orphans(spark, source, out, MONDAY)) == [
        *(
            ("course", id, distance)
            for id, distance in [(2, 0), (3, 1), (6, 0), (7, 1)]
        ),
        ("exam_results", 1, 3),
        ("registration", 1, 2),
        ("registration", 2, 0),
    ]
    assert quarantine_orphans(spark, out, out, TUESDAY).isEmpty()
    tables = open_tables(spark, out)
    assert collect_sorted_rows(tables["course"], "id") == [(1,), (4,), (5,)]
    assert collect_sorted_rows(tables["quarantined_exam_results"]) == [
        (1, 1, 55, None, "PASS", 3)
    ]
