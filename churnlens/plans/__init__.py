"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take a
``warehouse``, which defaults to a new one under ``spark.checkpoint.dir``.
"""
