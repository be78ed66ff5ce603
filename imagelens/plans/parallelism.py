"""Parallelism helpers for workloads whose cost Spark cannot estimate."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def file_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the task count for a stage that reads or writes many files, where input size understates the cost.

    The result is at least the core count and otherwise capped at the shuffle partition count.
    `df` should be cheap to count.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        cores
        if max_tasks <= cores
        else min(max(df.count() // rows_per_task, cores), max_tasks)
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run the actions in a thread pool under the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
