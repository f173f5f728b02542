"""Joins against a stored lookup table that may be tiny or as large as the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 250_000
ROWS_PER_SALT = 100_000
_MAX_SALTED_KEYS = 10_000


def _is_broadcastable(lookup_df: DataFrame, row_size: Column | int) -> bool:
    return (lookup_df.agg(F.sum(F.lit(row_size))).first()[0] or 0) <= BROADCAST_ROWS


def with_join_hint(lookup_df: DataFrame, row_size: Column | int = 1) -> DataFrame:
    """Measure a stored table and hint a broadcast join if it is small, else a sort-merge join.

    ``row_size`` is the size of each row as a multiple of a narrow row. Without a hint, Spark would
    broadcast the other side based on a size estimate that ignores any ``explode``.
    """
    return lookup_df.hint(
        "broadcast" if _is_broadcastable(lookup_df, row_size) else "merge"
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    how: str = "inner",
    row_size: Column | int = 1,
) -> DataFrame:
    """Join ``df`` to a stored lookup table with one row per join key, handling key skew.

    The lookup table's ``count_col`` holds the row count for each key. A small table is broadcast,
    as in :func:`with_join_hint`. Otherwise each hot key gets one salt per ``ROWS_PER_SALT`` rows,
    and its lookup row is replicated for every salt. ``how`` is ``inner`` or ``left``.
    """
    if _is_broadcastable(lookup_df, row_size):
        return df.join(F.broadcast(lookup_df), key, how)

    # A key outside the top _MAX_SALTED_KEYS has at most 1/10,000 of the rows and is not salted.
    hot_keys = lookup_df.filter(F.col(count_col) > ROWS_PER_SALT).orderBy(
        F.desc(count_col), key
    )
    salts = hot_keys.limit(_MAX_SALTED_KEYS).select(
        key, F.ceil(F.col(count_col) / ROWS_PER_SALT)
    )
    salts = F.broadcast(salts.toDF(key, "_salt"))
    num_salts = F.coalesce("_salt", F.lit(1))
    salted_df = df.join(salts, key, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated_df = lookup_df.join(salts, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
