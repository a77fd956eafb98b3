"""Academic records on Spark: registration, grading, standing, reports and data quality."""

from rollbook.session import build_session
from rollbook.sources.tables import open_tables

__all__ = ["build_session", "open_tables"]
