"""Sinks that write tables to the Spark catalog, a relational database or files."""
