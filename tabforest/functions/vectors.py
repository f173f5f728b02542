"""Feature vectors as plain arrays."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted


def to_double_array(columns: Iterable[str]) -> Column:
    """The named numeric columns as one ``array<double>``, in the order given."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")
