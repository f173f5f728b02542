"""Test that multi-index hashing matches brute-force Hamming search."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabforest.llm import hamming_search
from tabforest.llm.hamming_search import find_nearest_neighbors, sign_code
from tabforest.sources.tables import create_local_df
from tests.duck import assert_same_rows
from tests.llm import made_up


def assert_matches_exact_search(spark, rows, queries, k):
    def to_int_codes(records) -> set[tuple[int, int]]:
        non_null_rows = (row for row in records if None not in row)
        return {
            (item_id, int.from_bytes(code.ljust(9, b"\0")))
            for item_id, code in non_null_rows
        }

    expected = []
    for query_id, query in to_int_codes(queries):
        nearest = sorted(
            ((query ^ code).bit_count(), item_id)
            for item_id, code in to_int_codes(rows)
        )[:k]
        expected += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, start=1)
        ]
    dfs = (
        create_local_df(spark, records, "item long, bits binary")
        for records in (rows, queries)
    )
    actual = find_nearest_neighbors(
        *map(made_up.with_clashing_columns, dfs), k, "item", "bits"
    )
    assert_same_rows(actual.collect(), expected)


@pytest.mark.parametrize("n_bytes", [3, 8])
def test_random_codes_with_skew_and_edge_cases(spark, large_scale_joins, n_bytes):
    rng = random.Random(n_bytes)
    rows = [(i, rng.randbytes(n_bytes)) for i in range(600)]
    hot_code = rows[0][1]
    rows += [(i, hot_code) for i in range(600, 900)]
    rows += [(i, hot_code[:-1] + rng.randbytes(1)) for i in range(900, 950)]
    rows += [
        rows[1],
        (None, hot_code),
        (1_000, None),
        (1_025, hot_code[:2]),
        (1_050, b""),
    ]
    queries = [row for row in rows if (row[0] or 0) % 25 == 0] + [
        (-1, rng.randbytes(n_bytes))
    ]
    assert_matches_exact_search(spark, rows, queries, k=5)


def test_near_duplicates_are_sharded_without_losing_matches(
    spark, large_scale_joins, monkeypatch
):
    indexes = []
    original_probe = hamming_search._probe

    def spy_probe(active_queries, index, *args):
        indexes.append(index)
        return original_probe(active_queries, index, *args)

    monkeypatch.setattr(hamming_search, "_probe", spy_probe)
    rows = [(i, b"hot" + bytes([i])) for i in range(256)]
    assert_matches_exact_search(spark, rows, rows[::50], k=12)
    shard_counts = indexes[0].groupBy("segment", "value", "shard").count()
    assert shard_counts.agg(F.max("count")).first()[0] < 16


def test_k_above_row_count_includes_rows_at_max_distance(spark):
    assert_matches_exact_search(
        spark, [(1, b"\x00"), (2, b"\xff")], [(1, b"\x00")], k=10
    )


def test_empty_items_or_queries(spark):
    assert_matches_exact_search(spark, [], [(1, b"a")], k=3)
    assert_matches_exact_search(spark, [(1, b"a")], [], k=3)


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, None, math.nan, 2.0, 0.1, -0.0, 3.0], [], None]
    df = create_local_df(
        spark, [(vector,) for vector in vectors], "embedding array<double>"
    )
    codes = [row[0] for row in df.select(sign_code(F.col("embedding"))).collect()]
    assert codes == [bytes([0b10000110, 0b10000000]), b"", None]
