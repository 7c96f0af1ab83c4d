"""Built-in jobs that run on a folder of the service's tables.

Each job takes a SparkSession and the folder path, and returns a DataFrame. Jobs that write tables
use a new scratch warehouse. Most have an equivalent DuckDB query, which the tests use as a
reference.
"""
