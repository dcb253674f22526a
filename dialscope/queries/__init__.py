"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

The directory contains the tables defined in `dialscope.sources.datasets`. To use other inputs or thresholds,
call the underlying operator directly. Queries that can be expressed in plain SQL have an equivalent in `sql/`.
"""
