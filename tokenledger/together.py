"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tokenledger.sources.scratch import materialize


def run_concurrently[T](spark: SparkSession, *tasks: Callable[[], T]) -> list[T]:
    """Run the tasks concurrently, so the final stage of one does not leave the cluster idle.

    Wait for all tasks, then return their results or raise the first error in submission order.
    """
    with ThreadPoolExecutor(len(tasks) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def materialize_concurrently(
    spark: SparkSession, relations: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize the DataFrames concurrently and return them under the same keys."""
    tasks = [partial(materialize, df) for df in relations.values()]
    return dict(zip(relations, run_concurrently(spark, *tasks)))
