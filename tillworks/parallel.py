"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Call ``func`` on each item in its own thread, so small jobs do not leave the cluster idle.

    Jobs inherit the caller's job group and scheduler pool. All calls run to completion; then the
    results are returned, or the first error is raised, in the order of ``items``.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(func),
                item,
            )
            for item in items
        ]
    return [future.result() for future in futures]
