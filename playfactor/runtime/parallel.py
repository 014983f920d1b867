"""Helpers for choosing task parallelism and running independent Spark actions concurrently."""

import math
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Ids of the threads currently executing an action for ``run_concurrently``.
_busy_threads: set[int] = set()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-heavy work.

    Adaptive query execution sizes partitions by bytes, so it would assign a few megabytes of vectors
    to a single task even when they take minutes to process.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tasks_per_action(spark: SparkSession) -> int:
    """Divide ``task_count`` among the concurrent actions; more tasks would only add startup overhead."""
    return math.ceil(task_count(spark) / max(1, len(_busy_threads)))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in the order of ``items``.

    This lets one action use the cores that another leaves idle between stages. After a
    failure, actions that have not started are cancelled.
    """

    def run_action(item: Item) -> Result:
        _busy_threads.add(threading.get_ident())
        try:
            return action(item)
        finally:
            _busy_threads.discard(threading.get_ident())

    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
