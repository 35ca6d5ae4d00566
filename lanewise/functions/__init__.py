"""Row-level and aggregate expressions, written as Spark SQL strings using built-in functions."""
