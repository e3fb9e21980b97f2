"""Entry points for running every job and report on a data directory of corpus tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs run with their default
settings and write to a new folder under ``spark.checkpoint.dir``; to set the output path, call them
from :mod:`prosemill.plans`. Each ``*_sql`` module provides equivalent DuckDB SQL for tests.
"""
