"""Tests for size-based join strategy selection and hot key salting."""

import pytest

from tabforest.operators.joins import skew_safe_join, with_join_hint
from tests.duck import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(0, 200, 1, 7).selectExpr(
        "id", "IF(id < 120, 0, id % 30) AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_is_salted_across_partitions_without_losing_rows(
    rows, large_scale_joins, how
):
    counts_df = rows.groupBy("key").count().filter("key != 7")
    joined_df = skew_safe_join(rows, counts_df, "key", "count", how)
    assert_same_rows(joined_df.collect(), rows.join(counts_df, "key", how).collect())
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 2


def test_join_hint_broadcasts_only_small_tables(rows, capsys):
    for row_size, strategy in ((1, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        rows.join(with_join_hint(rows, row_size), "id").explain()
        assert strategy in capsys.readouterr().out
