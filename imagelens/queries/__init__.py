"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

Queries whose jobs persist output write to a new directory under `spark.checkpoint.dir`. To keep a job's
tables, call the job with your own `Warehouse` or use the CLI.
"""
