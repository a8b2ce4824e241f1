"""Jobs for the anime catalogue warehouse.

Each job takes a SparkSession and the extract directory, and returns a DataFrame. Jobs that write
tables also accept a target catalog or database, defaulting to a private one in the shared folder.
Most modules have a companion ``_sql`` module with equivalent DuckDB reference queries, against
which the jobs are tested.
"""
