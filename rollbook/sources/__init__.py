"""Table definitions and utilities for reading and publishing tables."""
