from datetime import datetime
from pathlib import Path

import pytest

from rollbook import cli, open_tables
from rollbook.jobs import JOBS
from tests.support import collect_sorted_rows

RECORDS = {
    "registration": [(1, 42, 1)],
    "exam_results": [
        (1, 1, 10, None, "FAIL"),
        (2, 1, None, None, "FAIL"),
        (3, 1, 60, None, "PASS"),
    ],
}


def test_default_job_lists_failing_students(spark, exports, capsys):
    cli.main(["--input", exports(**RECORDS)])
    assert "|42        |2         |" in capsys.readouterr().out


def test_job_accepts_input_output_and_run_time_options(spark, exports, out):
    cli.main(
        [
            "issue_warnings",
            "--input",
            exports(**RECORDS),
            "--output",
            out,
            "--run-time",
            "2025-02-01T01:00+01:00",
        ]
    )
    assert collect_sorted_rows(open_tables(spark, out)["student_warning"]) == [
        (1, 42, "fail in2course", datetime(2025, 2, 1))
    ]


def test_regrade_accepts_custom_bands_and_saves_result(spark, exports, out):
    band_args = ["--bands", "N<60,Y", "--null-grade", "?"]
    cli.main(
        ["regrade_with_bands", "--input", exports(**RECORDS), *band_args, "--save", out]
    )
    assert collect_sorted_rows(spark.read.parquet(out), "id", "grade") == [
        (1, "N"),
        (2, "?"),
        (3, "Y"),
    ]


def test_streaming_job_accepts_files_per_batch(spark, exports, out, capsys):
    cli.main(
        [
            "stream_failing_students",
            "--input",
            exports(**RECORDS),
            "--output",
            out,
            "--files-per-batch",
            "1",
        ]
    )
    assert "|42        |2         |" in capsys.readouterr().out


def test_write_job_requires_run_time(capsys):
    with pytest.raises(SystemExit):
        cli.main(["issue_warnings", "--input", "in", "--output", "out"])
    assert "--run-time" in capsys.readouterr().err


def test_help_renders_percent_sign_in_job_summary(capsys):
    def job(spark, input_dir: str):
        """Keep 90%, at most."""

    with pytest.raises(SystemExit):
        cli.run_command("program", {**JOBS, "job": job}, ["--help"])
    assert "Keep 90%, at most." in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
