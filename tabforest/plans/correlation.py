"""Pairwise Pearson correlations for detecting redundant or constant features and target leakage."""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabforest.functions.sql_text import quoted
from tabforest.sources.tables import create_local_df


def compute_correlations(df: DataFrame) -> DataFrame:
    """Return ``first_col``, ``second_col``, ``row_count`` and ``correlation`` per column pair.

    All columns must be numeric and non-null. The correlation is null if either column is constant.
    The first pass computes the means and the second sums the products of the centred values, which
    avoids precision loss for columns with a large offset. Each task emits one partial sum per pair.
    """

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_cols, num_cols))
        for batch in batches:
            values = np.array([column.to_numpy() for column in batch.columns])
            sums += values @ values.T
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    def centre_column(name: str, mean: float | None) -> Column:
        if isinstance(df.schema[name].dataType, IntegralType):
            return F.expr(f"double({quoted(name)} - {round(mean or 0)}BD)")
        return F.col(quoted(name)).cast("double") - (mean or 0)

    names, num_cols = df.columns, len(df.columns) + 1
    stats_template = "struct(avg({0}) AS mean, min({0}) < max({0}) AS varies)"
    column_stats = df.selectExpr(
        *(stats_template.format(quoted(name)) for name in names)
    ).first()
    centred_cols = (
        centre_column(name, stats.mean) for name, stats in zip(names, column_stats)
    )
    centred_df = df.select(*centred_cols, F.lit(1.0)).toDF(
        *(f"x{i}" for i in range(num_cols))
    )
    partial_sums_df = centred_df.mapInArrow(sum_products, "cell long, total double")
    sums = np.zeros((num_cols, num_cols))
    for cell, total in partial_sums_df.groupBy("cell").sum("total").collect():
        sums.flat[cell] = total

    row_count = int(sums[-1, -1])
    scatter = sums - np.outer(sums[-1], sums[-1]) / max(row_count, 1)

    def compute_pearson(i: int, j: int) -> float | None:
        if not (column_stats[i].varies and column_stats[j].varies):
            return None
        return min(
            max(scatter[i, j] / math.sqrt(scatter[i, i] * scatter[j, j]), -1.0), 1.0
        )

    pairs = combinations(range(len(names)), 2)
    return create_local_df(
        df.sparkSession,
        ((names[i], names[j], row_count, compute_pearson(i, j)) for i, j in pairs),
        "first_col string, second_col string, row_count long, correlation double",
    )
