"""Submit independent Spark jobs concurrently, so small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Prepared = TypeVar("Prepared")
Result = TypeVar("Result")

CONCURRENT_JOBS = 10


def run_with_ordered_finish(
    spark: SparkSession,
    items: Sequence[Item],
    prepare: Callable[[Item], Prepared],
    finish: Callable[[Item, Prepared], Result],
    ready: Callable[[Item], bool] = lambda item: True,
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run `prepare` on the items concurrently, and `finish` sequentially in input order.

    An item is submitted once it is `ready` or is next to be finished. After a failure no further
    items are finished, and running jobs are awaited before the error is raised.
    """
    futures: dict[int, Future] = {}
    results = []
    pool = ThreadPoolExecutor(max_workers)
    try:
        for current_index, item in enumerate(items):
            for index, candidate in enumerate(items):
                if index not in futures and (
                    index == current_index or ready(candidate)
                ):
                    futures[index] = pool.submit(
                        inheritable_thread_target(spark)(prepare), candidate
                    )
            results.append(finish(item, futures[current_index].result()))
    finally:
        pool.shutdown(cancel_futures=True)
    return results


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for all items concurrently and return the results in input order."""
    return run_with_ordered_finish(spark, list(items), job, lambda item, result: result)
