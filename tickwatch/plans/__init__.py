"""Predefined jobs that run on a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Plans treat the input tables as read-only. Plans that write take an `output` directory, which defaults to a
new directory under `spark.checkpoint.dir`. Each module has a matching `<module>_sql.py` with equivalent
DuckDB queries, which the tests use as a reference implementation.
"""
