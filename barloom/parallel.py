"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 4


def run_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Threads inherit the caller's job group. A model fit is a sequence of short jobs that leaves the cluster idle between
    them, so running several fits concurrently improves utilization.
    """
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(inherit_properties(func), item) for item in items]
        return [future.result() for future in futures]
