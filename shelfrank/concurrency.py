"""Helpers for submitting independent Spark jobs concurrently to improve executor utilization."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Map ``func`` over ``items``, preserving order. Threads inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as thread_pool:
        futures = [
            thread_pool.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
