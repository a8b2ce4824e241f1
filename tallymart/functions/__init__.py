"""Row-level expressions. They take column names and use only Spark's built-in functions."""
