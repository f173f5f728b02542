"""Parse and validate batches of positional rows against a schema.

Parsing keeps one DataFrame row per batch, so there is no shuffle and no batch can affect another.
A *parsed* DataFrame has a ``rows`` array column with one struct per submitted row:

* ``values``: the typed columns, or null if the row is not a list of the expected length;
* ``bad_column``: the first column with a type mismatch, or null.

``rows`` is empty for an empty batch and null for an unreadable one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructType

from tabforest.errors import SchemaError
from tabforest.functions.sql_text import quoted, text_literal
from tabforest.operators.projections import with_pushdown_barrier

_REJECTION_REASON = """
    CASE
        WHEN rows IS NULL THEN 'unreadable'
        WHEN size(rows) = 0 THEN 'empty'
        WHEN exists(rows, row -> row.values IS NULL) THEN 'shape'
        WHEN exists(rows, row -> row.bad_column IS NOT NULL) THEN 'type'
    END"""


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame with ``row_pos`` and the typed columns from an in-memory batch.

    An empty batch, or a row of the wrong length or type, raises :class:`SchemaError`.
    """
    if not rows:
        raise SchemaError("the batch is empty")
    full_schema = StructType.fromDDL(f"row_pos INT, {schema.toDDL()}")
    try:
        return spark.createDataFrame(
            [(pos, *row) for pos, row in enumerate(rows)], full_schema
        )
    except (TypeError, ValueError) as error:
        raise SchemaError(f"a row does not fit the schema: {error}") from error


def parse_batches(
    df: DataFrame, schema: StructType, column: str = "batch_rows"
) -> DataFrame:
    """Bind an ``array<array<string>>`` column, in which a null batch counts as empty."""
    batches_df = df.withColumn(column, F.coalesce(quoted(column), F.array()))
    return parse_text_rows(batches_df, column, schema)


def parse_text_rows(
    df: DataFrame,
    column: str,
    schema: StructType,
    to_string_expr: Callable[[str], str] = str,
) -> DataFrame:
    """Replace a column of raw string rows with the parsed ``rows`` column.

    A valid integer is an optional sign followed by ASCII digits, within its type's range.
    ``to_string_expr`` maps a raw value's SQL expression to the expression for a string column.
    """
    value_exprs = []
    not_null_checks = []
    integer_exprs = []
    error_cases = []
    for position, field in enumerate(schema):
        raw_expr = f"texts[{position}]"
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            value_exprs.append(f"{to_string_expr(raw_expr)} AS {name}")
            continue
        value_exprs.append(
            f"try_cast({raw_expr} AS {field.dataType.simpleString()}) AS {name}"
        )
        not_null_checks.append(f"typed.{name} IS NOT NULL")
        is_invalid = f"({raw_expr} IS NOT NULL AND typed.{name} IS NULL)"
        if isinstance(field.dataType, IntegralType):
            # The cast alone would accept leading and trailing whitespace.
            is_invalid += f" OR {raw_expr} RLIKE '[^-+0-9]'"
            integer_exprs.append(raw_expr)
        error_cases.append(f"WHEN {is_invalid} THEN {text_literal(field.name)}")

    # Fast path: most rows are valid, so check all their integer fields with a single regex match.
    validity_checks = [
        *not_null_checks,
        f"concat({', '.join(integer_exprs)}) NOT RLIKE '[^-+0-9]'",
    ]
    rows_sql = f"""
        zip_with(
            {quoted(column)},
            transform(
                {quoted(column)},
                texts -> IF(size(texts) = {len(schema)}, struct({", ".join(value_exprs)}), NULL)),
            (texts, typed) -> struct(
                typed AS values,
                CASE
                    WHEN typed IS NULL OR ({" AND ".join(validity_checks)}) THEN string(NULL)
                    {" ".join(error_cases)}
                END AS bad_column))"""
    return with_pushdown_barrier(df, column, F.expr(rows_sql)).withColumnRenamed(
        column, "rows"
    )


def get_accepted_rows(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the valid batches into rows of ``keys``, ``row_pos`` and the typed columns."""
    explode_sql = f"posexplode(IF({_REJECTION_REASON} IS NULL, rows.values, NULL)) AS (row_pos, row)"
    return parsed_df.select(*keys, F.expr(explode_sql)).select(
        *keys, "row_pos", "row.*"
    )


def get_rejected_batches(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the invalid batches with a ``reason``: unreadable, empty, shape or type."""
    return parsed_df.select(*keys, F.expr(f"{_REJECTION_REASON} AS reason")).filter(
        "reason IS NOT NULL"
    )


def get_submitted_rows(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with ``row_count``, ``row_pos``, ``has_shape`` and ``bad_column``.

    Invalid rows are included. A batch without rows produces one row with a null ``row_pos``. Its
    ``row_count`` is 0 if the batch is empty, and null if it is unreadable.
    """
    exploded_df = parsed_df.select(
        *keys, F.array_size("rows").alias("row_count"), F.posexplode_outer("rows")
    )
    return exploded_df.select(
        *keys,
        "row_count",
        F.expr("pos AS row_pos"),
        F.expr("col.values IS NOT NULL AS has_shape"),
        "col.bad_column",
        "col.values.*",
    )
