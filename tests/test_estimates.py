"""Tests that compare approximate queries with exact brute-force results."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean, quantiles

import numpy as np
import pytest

from tabforest.plans import evaluation, explanation, monitoring
from tabforest.presets import STAFF_SPEC
from tabforest.queries.evaluation import rmse_confidence_interval
from tabforest.queries.explanation import permutation_importance
from tabforest.queries.monitoring import feature_bin_edges
from tabforest.queries.workforce import score_quantiles
from tests import by_hand, made_up


def assert_near_quantile(estimate: float, values, probability: float) -> None:
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.005) * len(values) - 1


@pytest.fixture(scope="module")
def examples(odd_tables, model) -> list[tuple[list, int]]:
    """Return (feature vector, label) pairs for the records that have both."""
    codes = model.codes
    pairs = (
        (by_hand.vector(row, codes), by_hand.label(row))
        for row in odd_tables["employees"]
    )
    return [(vector, label) for vector, label in pairs if vector and label is not None]


def test_bin_edges_match_quantiles_of_valid_records(spark, odd_dir, odd_tables):
    valid_records = by_hand.usable(odd_tables["employees"])
    edges_by_column = defaultdict(list)
    for name, edge_no, edge in sorted(feature_bin_edges(spark, odd_dir).collect()):
        assert_near_quantile(edge, [row[name] for row in valid_records], edge_no / 32)
        edges_by_column[name].append(edge)
    assert len(edges_by_column) == 26
    assert all(
        len(edges) == 31 and edges == sorted(edges)
        for edges in edges_by_column.values()
    )


def test_bin_edges_stay_accurate_when_row_count_far_exceeds_sketch_size(spark):
    num_rows = 400_000
    df = spark.range(0, num_rows, numPartitions=7).selectExpr(
        "id * id + 9007199254740993 AS wide", "IF(id % 3 = 0, 5, -id) AS lumpy"
    )
    ids = np.arange(num_rows)
    columns = {
        "wide": ids * ids + 9007199254740993,
        "lumpy": np.where(ids % 3 == 0, 5, -ids),
    }
    for name, edge_no, edge in monitoring.compute_bin_edges(
        df, list(columns)
    ).collect():
        assert_near_quantile(edge, columns[name], edge_no / 32)


def test_score_quantiles_deduplicate_snapshots(spark, odd_dir, odd_tables, model):
    codes = model.codes
    forest = model.forest
    scores_by_group = defaultdict(list)
    for row in {
        row["snapshot_id"]: row for row in odd_tables["staff_snapshots"]
    }.values():
        if row["taken_at"] and (vector := by_hand.vector(row, codes)):
            month_start = row["taken_at"].date().replace(day=1)
            scores_by_group[month_start, row["department"]].append(
                by_hand.score(forest, vector)
            )
    rows = score_quantiles(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(scores_by_group)
    for row in rows:
        assert row.scored_rows == len(scores_by_group[row[:2]])
        for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, scores_by_group[row[:2]], probability)


def test_rmse_interval_matches_bootstrap_interval(spark, odd_dir, examples, model):
    forest, rng = model.forest, random.Random(1)
    errors = [
        (by_hand.score(forest, vector) - label) ** 2 for vector, label in examples
    ]
    bootstrap_rmses = [
        math.sqrt(fmean(rng.choices(errors, k=len(errors)))) for _ in range(2_000)
    ]
    low, *_, high = quantiles(bootstrap_rmses, n=40)
    (row,) = rmse_confidence_interval(spark, odd_dir).collect()
    assert (row.scored_rows, row.rmse) == (
        len(errors),
        pytest.approx(math.sqrt(fmean(errors))),
    )
    assert (row.rmse_low, row.rmse_high) == pytest.approx(
        (low, high), abs=(high - low) / 20
    )


@pytest.mark.parametrize("size", [1, 50])
def test_rmse_interval_has_zero_width_for_constant_errors(spark, size):
    scored_df = spark.range(size).selectExpr("0.25D AS prediction", "0 AS label")
    assert evaluation.rmse_interval(scored_df).collect() == [(size, 0.25, 0.25, 0.25)]


def test_permutation_importance_matches_exact_all_pairs_result(
    spark, odd_dir, examples, model
):
    forest, num_rows = model.forest, len(examples)
    baseline = by_hand.rmse(
        (by_hand.score(forest, vector), label) for vector, label in examples
    )
    rows = permutation_importance(spark, odd_dir).collect()
    assert [row.col_name for row in rows] == list(STAFF_SPEC.features)
    for slot, _, base_rmse, shuffled_rmse in rows:
        assert base_rmse == pytest.approx(baseline)
        splits = [node for node in forest.splits if node.slot == slot]
        if not splits:
            assert shuffled_rmse == base_rmse
            continue
        # Values that take the same branch at every split on this feature need only one evaluation.
        value_groups = defaultdict(list)
        for value in (vector[slot] for vector, _ in examples):
            branches = (
                (value in node.left_codes, value <= node.threshold) for node in splits
            )
            value_groups[tuple(branches)].append(value)
        sse = sum(
            len(group)
            * (
                by_hand.score(forest, [*vector[:slot], group[0], *vector[slot + 1 :]])
                - label
            )
            ** 2
            for vector, label in examples
            for group in value_groups.values()
        )
        assert shuffled_rmse**2 == pytest.approx(
            sse / num_rows**2, abs=0.2 / math.sqrt(num_rows)
        )


def test_feature_contributions_and_bias_sum_to_prediction(spark, odd_tables, model):
    df = made_up.create_df(spark, "employees", odd_tables["employees"][:200])
    totals = Counter()
    for row in explanation.top_feature_contributions(
        df, model, "record_id", top=33
    ).collect():
        totals[row.record_id] += row.contribution
    bias = fmean(tree.mean for tree in model.forest.trees)
    scores = dict(
        model.transform(df).select("record_id", "prediction").dropna().collect()
    )
    assert {key: bias + total for key, total in totals.items()} == pytest.approx(scores)


def test_auc_equals_fraction_of_concordant_pairs(spark):
    scored_df = spark.range(300).selectExpr(
        "id",
        "IF(id % 3 = 0, 0.5D, id % 17 / 17) AS prediction",
        "int(id % 17 > id % 23) AS label",
    )
    rows = scored_df.collect()
    positives, negatives = (
        [row.prediction for row in rows if row.label == label] for label in (1, 0)
    )
    expected = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    (actual,) = evaluation.compute_roc_auc(scored_df, "id").collect()
    assert actual == (300, len(positives), pytest.approx(expected))


def test_approximate_queries_handle_empty_input(spark, empty_dir):
    assert feature_bin_edges(spark, empty_dir).collect() == []
    assert score_quantiles(spark, empty_dir).collect() == []
    assert rmse_confidence_interval(spark, empty_dir).collect() == [
        (0, None, None, None)
    ]
    rmse_pairs = [row[2:] for row in permutation_importance(spark, empty_dir).collect()]
    assert rmse_pairs == [(None, None)] * 33
