"""Column expressions that use only built-in Spark functions, so no rows are processed in Python."""
