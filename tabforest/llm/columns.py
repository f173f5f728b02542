"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains special characters."""
    return F.col(quoted(name))


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with ``""`` and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(text_col).cast("string")), F.lit(""))


def fingerprint(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, for use as a grouping or join key."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]
