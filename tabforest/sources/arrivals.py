"""Helpers for filtering and partitioning data by arrival time.

The input must have a ``received_at`` column. If it is also partitioned by ``received_day`` or
``received_month`` (the first day of the month), partitions outside the date range are pruned.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.functions.times import month_of, within
from tabforest.sources.scratch import materialize


def filter_received_between(df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the rows received from ``start`` (inclusive) to ``end`` (exclusive)."""
    for partition_col, lower_bound in (
        ("received_day", start),
        ("received_month", start.replace(day=1)),
    ):
        if partition_col in df.columns:
            df = df.filter(
                F.col(partition_col).between(lower_bound, end - timedelta(days=1))
            )
    return df.filter(within("received_at", start, end))


def partition_by_arrival_month(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in one pass, partitioned by arrival month.

    Return it unchanged if it already has a ``received_day`` or ``received_month`` column.
    """
    if {"received_day", "received_month"} & set(df.columns):
        return df
    return materialize(
        df.withColumn("received_month", month_of("received_at")), "received_month"
    )


def list_arrival_months(df: DataFrame) -> list[date]:
    """Return the sorted start dates of the months in which rows were received."""
    months = df.select(month_of("received_at")).dropna().distinct().collect()
    return sorted(month_start for (month_start,) in months)
