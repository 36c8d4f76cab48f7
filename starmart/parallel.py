"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `jobs` concurrently and return their results in input order.

    Writing small tables sequentially leaves most of the cluster idle. All jobs finish before this function
    returns or raises. Jobs inherit the caller's job group and tags.
    """
    wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
    with ThreadPoolExecutor(max_workers=max(len(wrapped_jobs), 1)) as pool:
        futures = [pool.submit(job) for job in wrapped_jobs]
    return [future.result() for future in futures]
