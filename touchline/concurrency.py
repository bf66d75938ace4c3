"""Run independent Spark actions concurrently, so small jobs use capacity large ones leave idle."""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run all actions to completion, then return the results in order or raise the first error."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def memoize_action(
    action: Callable[..., Result], *args: object
) -> Callable[[], Result]:
    """Return a thread-safe callable that runs the action once and caches its result or error."""
    lock, future = threading.Lock(), Future()

    def get_result() -> Result:
        with lock:
            if not future.done():
                try:
                    future.set_result(action(*args))
                except Exception as error:
                    future.set_exception(error)
        return future.result()

    return get_result
