"""Submit independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    func: Callable[..., Result],
    *args: object
) -> Future[Result]:
    """Run `func` in the thread pool with its own copy of the caller's job group, scheduler pool and tags."""
    return pool.submit(inheritable_thread_target(spark)(func), *args)


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    with ThreadPoolExecutor() as pool:
        futures = [submit(pool, spark, func, item) for item in items]
        return [future.result() for future in futures]
