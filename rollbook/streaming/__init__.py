"""Streaming jobs that apply the same business rules as the batch jobs.

``jobs.py`` contains the entry points. Each ``.sql`` file is a DuckDB reference query for the job of the same name.
Tests check that the job's final result matches it regardless of micro-batch boundaries.
"""
