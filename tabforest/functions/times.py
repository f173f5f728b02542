"""Date expressions for ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp_col), "month")


def within(timestamp_col: str, start: date | None, end: date | None) -> Column:
    """Build the predicate ``start <= timestamp < end``. ``None`` leaves that side unbounded.

    Spark does not push this predicate down to Parquet. Only partition pruning can reduce the scan.
    """
    conditions = [
        f"{quoted(timestamp_col)} {op} TIMESTAMP_NTZ'{bound.isoformat()}'"
        for op, bound in ((">=", start), ("<", end))
        if bound is not None
    ]
    return F.expr(" AND ".join(conditions) or "true")
