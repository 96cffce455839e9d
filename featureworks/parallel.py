"""Concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    func: Callable[[Item], Result], items: Iterable[Item], jobs_per_item: int = 1
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order.

    A model fit is a sequence of short jobs that leaves executors idle in between, so folds and trials are
    submitted concurrently. ``spark.featureworks.concurrentJobs`` sets the concurrency limit (8 by default).
    Set ``jobs_per_item`` when ``func`` itself runs that many concurrent jobs.
    """
    spark = SparkSession.active()
    max_jobs = int(spark.conf.get("spark.featureworks.concurrentJobs", "8"))
    with ThreadPoolExecutor(max(max_jobs // jobs_per_item, 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
