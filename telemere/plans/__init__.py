"""Predefined plans that run the library's jobs on a data folder. Each is a function of (spark, data_dir).

A plan works in a new folder under `spark.checkpoint.dir` and never modifies the data folder. Plans with an exactly
defined result have a DuckDB reference query in a `<PLAN>_SQL` constant, and the tests assert that the two match.
"""
