"""Run independent Spark actions concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_background(spark: SparkSession, action: Callable[[], Any]) -> Future:
    """Start an action on a background thread that inherits the caller's job group and tags."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently, wait for all of them to finish, and return their results in order."""
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
