"""Helpers for formatting Spark SQL identifiers and literals.

Expressions that span dozens of columns or hundreds of tree nodes are built as SQL strings and
parsed once, because the Column API makes several JVM calls per operator.
String values from the data are never interpolated into this SQL.
"""

import math


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Format a name or pattern as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
