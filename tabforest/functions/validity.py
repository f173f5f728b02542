"""Null-safe predicates that check whether a row can be converted to a feature vector."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tabforest.functions.codes import encode
from tabforest.functions.sql_text import quoted
from tabforest.spec import FeatureSpec


def nan_to_null_sql(schema: StructType, columns: Iterable[str]) -> list[str]:
    """Build one SQL expression per column, replacing NaN with null."""
    float_cols = {
        field.name.lower()
        for field in schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return [
        f"nanvl({quoted(name)}, NULL)" if name.lower() in float_cols else quoted(name)
        for name in columns
    ]


def all_present(schema: StructType, columns: Iterable[str]) -> Column:
    """Check that none of the given columns is null or NaN."""
    conditions = (f"{expr} IS NOT NULL" for expr in nan_to_null_sql(schema, columns))
    return F.expr(" AND ".join(conditions) or "true")


def is_complete(schema: StructType, spec: FeatureSpec) -> Column:
    """Check that no feature is missing and every codebook column has a known value."""
    condition = all_present(schema, spec.features)
    for name, code_book in spec.code_books.items():
        condition &= F.isnotnull(encode(name, code_book))
    return condition


def is_trainable(schema: StructType, spec: FeatureSpec) -> Column:
    """Check that a row is valid for training: it has complete features and a ``label``."""
    return is_complete(schema, spec) & all_present(schema, ["label"])
