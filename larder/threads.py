"""Helpers for submitting independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_background(spark: SparkSession, task: Callable, *args) -> Future:
    """Start `task` on a thread that inherits the caller's job group, tags and scratch scope."""
    pool = ThreadPoolExecutor(max_workers=1)
    future = pool.submit(
        copy_context().run, inheritable_thread_target(spark)(task), *args
    )
    pool.shutdown(wait=False)
    return future


def run_in_parallel(spark: SparkSession, *tasks: Callable) -> list:
    """Run the tasks concurrently and return their results. Exceptions propagate only after all tasks finish."""
    futures = [run_in_background(spark, task) for task in tasks]
    wait(futures)
    return [future.result() for future in futures]
