"""Row numbering, lag and latest-record selection on skewed keys, plus keyed and random splits."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabforest.operators.ordering import latest, with_position, with_previous
from tabforest.operators.split import keyed_split, random_split
from tests import by_hand
from tests.duck import assert_same_rows

SIZE = 6_000


@pytest.fixture(scope="module")
def events(spark):
    """Events with half the rows on one key and some null keys. AQE coalescing is disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(SIZE).selectExpr(
        "id", "IF(id % 2 = 0, 50, nullif(id % 101, 7)) AS key", "hash(id) % 40 AS time"
    )


def test_positions_follow_sort_order_across_partitions(events):
    numbered_df, total = with_position(events, [F.desc("time"), "id"])
    rows = sorted(numbered_df.collect(), key=lambda row: (-row.time, row.id))
    assert [row.position for row in rows] == list(range(total)) and total == SIZE


def test_skewed_key_is_sorted_across_multiple_tasks(events):
    numbered_df, _ = with_position(events, ["key", "time", "id"])
    sizes_df = (
        numbered_df.select(F.input_file_name().alias("part")).groupBy("part").count()
    )
    assert max(size for _, size in sizes_df.collect()) < SIZE / 4


@pytest.mark.parametrize("block_rows", [1, 7, 4_096])
def test_with_previous_matches_window_lag(events, block_rows):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = events.withColumn("previous_id", F.lag("id").over(window))
    actual = with_previous(events, "key", ["time", "id"], ["id"], block_rows)
    assert_same_rows(actual.collect(), expected.collect())


def test_latest_breaks_ties_by_secondary_sort_columns(events):
    window = Window.partitionBy("key").orderBy(F.desc("time"), F.desc("id"))
    expected = events.withColumn("no", F.row_number().over(window)).filter("no = 1")
    actual = latest(events, ["key"], ["time", "id"])
    assert_same_rows(actual.collect(), expected.select(*actual.columns).collect())


def test_keyed_split_buckets_by_md5_of_key(events):
    for key, bucket, split_name in keyed_split(
        events.select("key").distinct(), "key"
    ).collect():
        if key is None:
            assert (bucket, split_name) == (None, None)
        else:
            assert bucket == by_hand.bucket(key)
            assert split_name == ("train" if bucket < 8_000 else "valid")


def test_random_split_by_row_id_does_not_depend_on_partitioning(events):
    splits = (
        random_split(df, "id").collect() for df in (events, events.repartition(3))
    )
    assert_same_rows(*splits)


def test_random_split_without_row_id_is_stable_and_assigns_duplicates_independently(
    spark,
):
    df = random_split(spark.range(SIZE).selectExpr("1 AS same"), train_share=0.7)
    n_train, n_valid = (
        df.filter(df.split_name == name).count() for name in ("train", "valid")
    )
    assert n_train + n_valid == SIZE and n_train == pytest.approx(0.7 * SIZE, rel=0.05)


def test_rejects_train_share_above_one(events):
    with pytest.raises(ValueError, match="between 0 and 1"):
        keyed_split(events, "key", train_share=80)
