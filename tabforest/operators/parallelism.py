"""Repartitioning and concurrent jobs, to improve cluster utilization and limit task size."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted
from tabforest.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

PARALLEL_FITS = 3
SMALL_INPUT_BYTES = 2**30
_MAX_FILES_MEASURED = 64


def is_small_input(df: DataFrame) -> bool:
    """Return whether ``df`` reads a small amount of data from fewer files than there are cores.

    Such input may not split into enough tasks, and is worth a shuffle before costly per-row work.
    """
    spark = df.sparkSession
    file_limit = min(spark.sparkContext.defaultParallelism, _MAX_FILES_MEASURED)
    if df.isStreaming or not 0 < storage.input_file_count(df) < file_limit:
        return False
    file_sizes = (storage.size(spark, unquote(uri)) for uri in df.inputFiles())
    return sum(file_sizes) <= SMALL_INPUT_BYTES


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores; return any other input unchanged.

    Intended for per-row transformations. Do not use it before a fit, which depends on row order.
    """
    if is_small_input(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` so that a partitioned write produces few files.

    For large inputs, skewed partitions are split across several tasks.
    """
    if is_small_input(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def limit_partition_size(df: DataFrame, max_rows: int) -> DataFrame:
    """Repartition ``df`` as needed to have at most about ``max_rows`` rows per partition.

    Rows are counted first and shuffled only if a partition exceeds the limit. Row order after a
    shuffle is nondeterministic, so partitions are sorted by row hash for reproducible seeded fits.
    """
    counts = (
        df.groupBy(F.spark_partition_id()).count().collect()
    )  # One row per partition.
    sizes = [size for _, size in counts]
    if max(sizes, default=0) <= max_rows:
        return df
    repartitioned_df = df.repartition(math.ceil(sum(sizes) / max_rows))
    return repartitioned_df.sortWithinPartitions(F.xxhash64(*map(quoted, df.columns)))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int,
) -> list[Result]:
    """Run a Spark job per item, ``at_once`` at a time, and return the results in input order.

    Fitting a forest runs a series of short stages, so concurrent fits use otherwise idle cores.
    Each fit caches its own input, so cluster memory limits the concurrency.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
