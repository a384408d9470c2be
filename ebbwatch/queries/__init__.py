"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Each query runs operators or jobs on the directory's tables with default settings. Jobs write their
output to a new directory under ``spark.checkpoint.dir``. Where a query can be expressed in SQL, the
matching ``_sql`` module provides a DuckDB reference implementation, and the tests compare the two.
"""
