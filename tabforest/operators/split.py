"""Train/validation splitting.

Both strategies only tag rows with a ``split_name`` column, so they need no shuffle and one scan
serves both sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.functions.draws import BUCKETS, key_bucket, uniform_sql
from tabforest.functions.sql_text import double, quoted
from tabforest.sources.scratch import materialize

TRAIN, VALID = "train", "valid"
TRAIN_FRACTION = 0.8
SEED = 42


def _with_split_name(df: DataFrame, rand_sql: str, train_share: float) -> DataFrame:
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    split_map = f"map(true, '{TRAIN}', false, '{VALID}')"
    return df.withColumn(
        "split_name", F.expr(f"{split_map}[{rand_sql} < {double(train_share)}]")
    )


def keyed_split(
    df: DataFrame, key: str, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split by ``key``, adding ``bucket_no`` and ``split_name``. Both are null for a null key.

    Rows with the same key get the same split, so a person's records cannot leak into validation.
    """
    bucketed_df = df.withColumn("bucket_no", key_bucket(key, seed))
    return _with_split_name(bucketed_df, f"bucket_no / {BUCKETS}", train_share)


def random_split(
    df: DataFrame,
    row_id: str | None = None,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Assign each row to a split independently at random.

    With a unique ``row_id`` the assignment is based on its hash. Without one it depends on the
    partitioning, so the result is materialized to keep assignments stable.
    """
    if row_id is not None:
        return _with_split_name(df, uniform_sql(seed, quoted(row_id)), train_share)
    return materialize(_with_split_name(df, f"rand({seed:d})", train_share))


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.filter(F.col("split_name") == split_name)
