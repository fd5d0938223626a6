"""Column expressions composed from Spark built-in functions."""
