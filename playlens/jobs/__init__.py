"""Batch entry points.

Every job takes a SparkSession and a directory of input tables, and returns a DataFrame. Jobs that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``<name>_sql`` module holds the DuckDB reference queries for the jobs in ``<name>``. The tests compare
job output against them.
"""
