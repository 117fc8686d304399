"""Named queries: each takes a SparkSession and an input path, and returns a DataFrame.

``data`` is a folder containing the tables as ``NAME.parquet``. A query that reads a single table
also accepts the path of that table. Queries that write results take an ``output`` folder, which
defaults to a new folder in shared scratch space.

Each ``TOPIC_sql`` module provides DuckDB reference SQL for testing the queries in ``TOPIC``.
"""
