"""Data quality checks that return rule violations in pending changes and stored tables."""
