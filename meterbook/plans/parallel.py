"""Run independent Spark jobs concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_in_parallel(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run the steps concurrently, wait for all, and return their results or raise the first error in step order.

    Each step inherits the caller's job group and scratch scope, so cancellation and cleanup still apply.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(wrap_target(copy_context().run), step) for step in steps]
    return [future.result() for future in futures]
