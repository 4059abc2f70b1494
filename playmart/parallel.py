"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run jobs in a thread pool so that one job's straggler tasks don't leave the cluster idle.

    Each job inherits the caller's job group and scratch scope. Waits for all jobs to finish before
    returning or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        inherit = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, inherit(job)) for job in jobs]
        return [future.result() for future in futures]
