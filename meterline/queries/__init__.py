"""Predefined queries: functions that take `(spark, data_dir)` and read a directory of input tables.

Each query connects a reader to a metric or job using the standard report parameters. Jobs write to a new directory
in the shared scratch space and return the stored result; call `meterline.plans` or `meterline.streaming` to choose
the output directory. Queries that can be expressed in plain SQL have an equivalent DuckDB statement that serves as
their specification, and the tests compare the two.
"""
