"""Parallelism helpers for stages where input size is a poor estimate of compute cost."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for stages that AQE cannot size, such as fetches or stateful streaming.

    Uses the session setting, with a minimum of one partition per core. Spark's default is ignored in local mode.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has too few splits for the available cores. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )


def concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to independent items in a thread pool, so that short Spark stages share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
