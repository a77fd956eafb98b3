"""Database server monitoring: lock contention and account privileges."""
