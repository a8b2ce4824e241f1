"""Run independent Spark actions concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 5

Result = TypeVar("Result")


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions.

    The core count alone is too low under dynamic allocation until the executors have registered.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, num_partitions)


def try_run_parallel(
    spark: SparkSession,
    action: Callable[[str], Result],
    names: Iterable[str],
    max_concurrency: int = MAX_CONCURRENCY,
) -> dict[str, Future[Result]]:
    """Run ``action`` for every name and return the completed futures, including failed ones.

    The actions inherit the caller's job group and scheduler pool, so cancelling the job group
    cancels them too.
    """
    with ThreadPoolExecutor(max_concurrency, thread_name_prefix="tallymart") as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }


def run_parallel(
    spark: SparkSession,
    action: Callable[[str], Result],
    names: Iterable[str],
    max_concurrency: int = MAX_CONCURRENCY,
) -> dict[str, Result]:
    """Return ``action(name)`` for every name, or raise the first failure after all complete."""
    futures = try_run_parallel(spark, action, names, max_concurrency)
    for name, future in futures.items():
        if error := future.exception():
            error.add_note(f"while working on {name}")
            raise error
    return {name: future.result() for name, future in futures.items()}
