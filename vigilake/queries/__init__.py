"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never modified:
a query that runs a job uses its own store in the session's shared directory.
"""
