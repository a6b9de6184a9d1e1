"""Built-in jobs for the animal sanctuary network dataset.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that also write tables
accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each job module has a
companion ``_sql`` module of equivalent DuckDB queries, which the tests use as reference implementations.
"""
