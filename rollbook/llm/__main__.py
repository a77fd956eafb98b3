"""Command-line entry point for the corpus jobs."""

from rollbook.cli import run_command
from rollbook.jobs import discover_jobs
from rollbook.llm import jobs

run_command("rollbook.llm", discover_jobs(jobs))
