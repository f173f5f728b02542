"""Predicate pushdown and whole-stage codegen barriers for expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for filters on it.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference, so a filter on 30 parsed fields would parse each line 30 times. It does not inline
    the output of a generator. Filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.array(expr)).withColumn(
        name, F.explode_outer(quoted(name))
    )


def isolate_codegen(expr: Column) -> Column:
    """Wrap ``expr`` so that its projection is excluded from whole-stage code generation.

    Whole-stage code generation puts a scan and all expressions over it into one method. The JVM
    does not JIT-compile methods larger than 8,000 bytes, which makes the whole stage several
    times slower. A projection that contains a lambda is generated separately, in small methods.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), expr)
