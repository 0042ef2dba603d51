"""Helpers for running Spark actions concurrently and tuning parallelism."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_ACTIONS = 6

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run actions concurrently so that executors do not sit idle waiting for straggler tasks.

    All actions finish before the first failure is raised. They inherit the caller's job group.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    df: DataFrame, total_size: int, size_per_partition: int
) -> int:
    """Return the partition count needed for `total_size`, with the session's shuffle partitions as the minimum."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / size_per_partition))


def has_few_splits(df: DataFrame) -> bool:
    """Return whether a scan would leave at least half of the cores idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive parsing if it has too few splits to use the available cores."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if has_few_splits(df)
        else df
    )
