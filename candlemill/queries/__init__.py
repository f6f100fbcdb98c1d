"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Batch queries that write output also accept ``output_dir``. If it is omitted, and for stream
replays, a new folder under ``spark.checkpoint.dir`` is used. Each ``*_sql`` module holds DuckDB
reference SQL for the matching query module, which the tests use to verify the Spark results.
"""
