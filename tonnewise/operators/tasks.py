"""Helpers for controlling parallelism and shipping Python code to executors."""

import sys
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Largest group, in rows, that may be processed by a single task.
ROWS_PER_TASK = 200_000


def register_pickle_by_value(module_name: str) -> None:
    """Serialise a module's functions with each task, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition for an expensive step if there are fewer input files than cores. Larger input is not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if 0 < len(df.inputFiles()) < num_cores else df


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition data that is small now but is about to be exploded or is expensive to process for its size.

    Adaptive query execution would coalesce it into a few partitions, but respects an explicit partition count.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, so small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
