"""Test that each job matches its reference SQL on sample, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.jobs import JOBS
from rollbook.operators import joins
from tests.support import (
    SQL_STATEMENTS,
    assert_same_table,
    run_duckdb_query,
    settings,
    write_exports,
)

# Unlike a typical local session: no automatic broadcast joins, no partition coalescing, and a time zone with DST.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "Australia/Lord_Howe",
}


def run_jobs_concurrently(spark, source, request):
    """Run the jobs for a class's selected tests concurrently, since a single job leaves most cores idle."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, source).toArrow(), JOBS[name])
            for name in job_names
        }


def test_every_sql_statement_has_a_matching_job():
    assert SQL_STATEMENTS.keys() <= JOBS.keys()


class TestSample:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, sample, request):
        return run_jobs_concurrently(spark, sample, request)

    @pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
    def test_job_matches_reference_sql(self, results, sample, name):
        expected = run_duckdb_query(sample, SQL_STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_table(results[name].result(), expected)


class TestOddRecords:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, odd, request):
        with settings(spark, CLUSTER_LIKE_CONF), pytest.MonkeyPatch.context() as patch:
            patch.setattr(joins, "SMALL_BYTES", 0)
            return run_jobs_concurrently(spark, odd, request)

    @pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
    def test_job_matches_reference_sql(self, results, odd, name):
        expected = run_duckdb_query(odd, SQL_STATEMENTS[name])
        assert expected.num_rows > 0
        assert_same_table(results[name].result(), expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def empty(tmp_path_factory):
        return write_exports(tmp_path_factory.mktemp("empty"))

    @pytest.fixture(scope="class")
    @staticmethod
    def results(spark, empty, request):
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            return run_jobs_concurrently(spark, empty, request)

    @pytest.mark.parametrize(
        "name", sorted(JOBS.keys() - {"compact_tables", "constraint_summary"})
    )
    def test_job_returns_only_static_rows(self, results, empty, name):
        if name in SQL_STATEMENTS:
            assert_same_table(
                results[name].result(), run_duckdb_query(empty, SQL_STATEMENTS[name])
            )
        else:
            assert results[name].result().num_rows == 0
