"""Batch jobs, organized by domain.

In each domain, ``jobs.py`` contains the entry points, which take a session and an input directory and handle
all reading and publishing. The other modules implement the business logic as DataFrame transformations. Each ``.sql``
file is a plain DuckDB reference query for the job of the same name, and the tests check the job's output against it.
"""
