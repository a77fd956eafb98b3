"""Command-line interface. Exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from types import EllipsisType

from pyspark.sql import DataFrame

from rollbook.functions.clock import as_utc, now
from rollbook.functions.grades import Bands
from rollbook.jobs import JOBS
from rollbook.session import build_session
from rollbook.streaming.runner import TriggerConfig

DEFAULT_JOB = "failing_students"

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_JOB)
    run_command("rollbook", JOBS, argv)


def run_command(
    program: str,
    jobs: Mapping[str, Callable[..., DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Parse the command-line arguments and run the selected job from ``jobs``."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job_name, master, save_path, show_rows = (
        options.pop(option) for option in ("job", "master", "save", "show")
    )
    if "files_per_batch" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("follow_seconds")
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    if "run_time" in options:
        log.info(
            "To restart this run, give --run-time %s", options["run_time"].isoformat()
        )
    result = jobs[job_name](build_session(master), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(show_rows, truncate=False)


def parse_time(text: str) -> datetime:
    """Parse an ISO timestamp or ``now``. Timestamps without a time zone are treated as UTC."""
    return now() if text == "now" else as_utc(datetime.fromisoformat(text))


def parse_bands(text: str) -> Bands:
    """Parse a grading scale such as ``F<50,C<70,B<90,A``."""
    bands = (band.partition("<") for band in text.split(","))
    return tuple(
        (int(upper_bound) if upper_bound else None, grade)
        for grade, _, upper_bound in bands
    )


_VALUE_PARSERS = {
    int: int,
    int | None: int,
    float: float,
    str: str,
    str | None: str,
    str | None | EllipsisType: str,
    Sequence[int] | None: lambda text: [int(number) for number in text.split(",")],
    datetime | None: parse_time,
    Bands: parse_bands,
}


def _build_parser(
    program: str, jobs: Mapping[str, Callable[..., DataFrame]]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(command, parameter)
        command.add_argument(
            "--save", metavar="PATH", help="write the returned table there as Parquet"
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="or print this many of its rows",
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
    return parser


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    name, default = parameter.name, parameter.default
    flag = "--" + name.replace("_", "-")
    if name == "input_dir":
        command.add_argument(
            "--input",
            dest=name,
            required=True,
            help="a folder of exports or of published versions",
        )
    elif name == "output_dir":
        command.add_argument(
            "--output", dest=name, required=True, help="the folder to publish to"
        )
    elif name == "run_time":
        command.add_argument(
            flag,
            type=parse_time,
            required=True,
            help="an ISO time or 'now'; it names the run",
        )
    elif name == "pace":
        command.add_argument(
            "--files-per-batch",
            type=int,
            help="the most files to take in one micro-batch",
        )
        command.add_argument(
            "--follow-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
    elif parameter.annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parse = _VALUE_PARSERS[parameter.annotation]
        command.add_argument(
            flag, type=parse, default=default, help=f"default: {default}"
        )
