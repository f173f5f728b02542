"""Skew-resistant row numbering, lag and deduplication over a total order.

A window partitioned by a key sorts each key's rows in a single task, and an unpartitioned window
does so for the whole table. These operators range-partition on the full sort order instead, which
spreads even a heavily skewed key evenly across partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted
from tabforest.sources.scratch import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add ``position``, a zero-based row number ordered by ``order_by``; also return the row count.

    The ordering should be total, because tied rows end up in the same task.
    """
    # Sorting reads its input twice, first to sample the range bounds.
    cached_df = df.persist()
    try:
        sorted_df = materialize(
            cached_df.orderBy(*order_by).withColumn(
                "position", F.monotonically_increasing_id()
            )
        )
    finally:
        cached_df.unpersist()

    partition_id = f"CAST(shiftright(position, {_ROW_BITS}) AS INT)"
    sizes = dict(
        sorted_df.groupBy(F.expr(partition_id)).count().collect()
    )  # One per partition.
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    position = F.expr(f"{offset_sql} + (position & {2**_ROW_BITS - 1}L)")
    return sorted_df.withColumn("position", position), offsets[-1]


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
    rows_per_block: int = 4096,
) -> DataFrame:
    """Add ``previous_<column>``: the column lagged by one row per key, null in a key's first row.

    The sorted rows are split into blocks of ``rows_per_block``. The last row of each block is
    replicated into the next, so that blocks can be processed independently.
    """
    numbered_df, _ = with_position(df, [key, *order_by])
    block_id = f"position DIV {rows_per_block}"
    blocks_df = numbered_df.withColumn(
        "_block",
        F.expr(f"explode(sequence({block_id}, (position + 1) DIV {rows_per_block}))"),
    )
    window = Window.partitionBy("_block").orderBy("position")
    same_key = F.lag(quoted(key)).over(window).eqNullSafe(F.col(quoted(key)))
    lag_cols = {
        f"previous_{name}": F.when(same_key, F.lag(quoted(name)).over(window))
        for name in columns
    }
    return (
        blocks_df.withColumns(lag_cols)
        .filter(f"_block = {block_id}")
        .drop("_block", "position")
    )


def latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_row"), *aggregates
    )
    return latest_df.select(*keys, "_row.*", *latest_df.columns[len(keys) + 1 :])
