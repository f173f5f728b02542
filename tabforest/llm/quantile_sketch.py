"""Mergeable quantile sketches stored as tables of bucket counts (Masson et al., "DDSketch", 2019).

Bucket bounds grow geometrically, so every quantile has a relative error of at most 1%. Sketches
are merged by summing counts, which makes the result independent of partitioning. A hot key is
spread across its buckets instead of being shuffled to a single task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_GROWTH_FACTOR = 1.02
MIN_VALUE = 1e-4


def build_sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``count`` of non-null values per ``keys`` and ``bucket``.

    Values below ``MIN_VALUE`` are clamped to it. Values up to 2**31 need fewer than 1,600 buckets.
    """
    bucket = F.ceil(
        F.log(F.greatest(value, F.lit(MIN_VALUE))) / math.log(BUCKET_GROWTH_FACTOR)
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and one column per named quantile, grouped by ``keys``."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    )
    cumulative_df = merge(sketches, keys).withColumn("reached", cdf)
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )
