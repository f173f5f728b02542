"""Tests for random forest training queries: row counts, save/load round trips and holdout accuracy.

Each check runs on the synthetic edge-case tables and on the provided medium-sized dataset.
"""

import math
from collections import defaultdict
from functools import cached_property
from itertools import product
from statistics import fmean, pstdev

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabforest.presets import SCORING_SCHEMA, STAFF_SPEC
from tabforest.queries import inputs_sql
from tabforest.queries.listing import all_queries
from tabforest.sources.tables import table_path
from tabforest.trees import Forest
from tests import by_hand, duck

OVER_TIME_INDEX = STAFF_SPEC.features.index("over_time")


class Tables:
    """Tables from a data directory, loaded as lists of dicts."""

    def __init__(self, data_dir: str) -> None:
        self.folder = data_dir
        self.employees = self.read("employees")
        self.usable = by_hand.usable(self.employees)
        self.train = by_hand.filter_by_bucket_range(self.usable, 0, 8_000)
        self.valid = by_hand.filter_by_bucket_range(self.usable, 8_000, 10_000)
        self.holdout = by_hand.holdout(self.train, self.valid)
        self.label_deviation = pstdev(map(by_hand.label, self.usable))

    def read(self, name: str) -> list[dict]:
        return pq.read_table(table_path(self.folder, name)).to_pylist()

    def select(self, sql: str) -> list[dict]:
        with duck.connect(self.folder) as connection:
            result = connection.sql(sql)
            return [dict(zip(result.columns, row)) for row in result.fetchall()]

    @cached_property
    def usable_lines(self) -> list[dict]:
        return by_hand.usable(self.select(inputs_sql.DATA_LINES))


def assert_holdout(row, expected: dict, gain: float = 0.95) -> None:
    common_metrics = {name: value for name, value in expected.items() if name in row}
    assert {name: row[name] for name in common_metrics} == pytest.approx(common_metrics)
    assert row.rmse < gain * expected["baseline_rmse"]


def assert_overtime_scores_higher(scored: list[tuple[dict, float]]) -> None:
    by_overtime = defaultdict(list)
    by_features = defaultdict(set)
    for row, prediction in scored:
        assert 0 <= prediction <= 1
        by_overtime[row["over_time"]].append(prediction)
        by_features[tuple(row[name] for name in STAFF_SPEC.features)].add(prediction)
    assert fmean(by_overtime["Yes"]) > fmean(by_overtime["No"])
    assert all(len(predictions) == 1 for predictions in by_features.values())


def parse_submitted_rows(payload: str) -> list[dict]:
    return [
        dict(zip(SCORING_SCHEMA.names, row)) for row in by_hand.parse_payload(payload)
    ]


def status(payload: str | None, codes: dict) -> str:
    if payload_error := by_hand.get_payload_error(payload, SCORING_SCHEMA):
        return "empty" if payload_error == "empty" else "error"
    return (
        "ok"
        if all(by_hand.vector(row, codes) for row in parse_submitted_rows(payload))
        else "error"
    )


def check_random_split(rows, tables):
    split_by_id = dict(rows)
    assert len(rows) == len(split_by_id) == len(tables.employees)
    assert set(split_by_id.values()) == {"train", "valid"}
    for labels in ({"No"}, {"Yes"}, {row["attrition"] for row in tables.employees}):
        matching_rows = (row for row in tables.employees if row["attrition"] in labels)
        splits = [split_by_id[row["record_id"]] for row in matching_rows]
        assert abs(splits.count("valid") - len(splits) / 5) <= 2 * math.sqrt(
            len(splits)
        )


def check_train_from_csv(rows, tables):
    columns = ["employee_number", *STAFF_SPEC.indexed]
    duck.assert_same_rows(
        (row[:5] for row in rows),
        (
            [*map(line.get, columns), by_hand.label(line)]
            for line in tables.usable_lines
        ),
    )
    train_rows = [row for row in rows if row.split_name == "train"]
    valid_rows = [row for row in rows if row.split_name == "valid"]
    assert len(train_rows) + len(valid_rows) == len(rows)
    assert abs(len(valid_rows) - len(rows) / 5) < 2 * math.sqrt(len(rows))

    vocab = {name: {row[name] for row in train_rows} for name in STAFF_SPEC.indexed}
    for row in rows:
        assert (row.prediction is None) == any(
            row[name] not in vocab[name] for name in vocab
        )
    scored = [row for row in valid_rows if row.prediction is not None]
    rmse = by_hand.rmse((row.prediction, row.label) for row in scored)
    assert list({row.valid_rmse for row in rows}) == [pytest.approx(rmse)]
    label_mean = fmean(row.label for row in train_rows)
    assert rmse < 0.95 * by_hand.rmse((label_mean, row.label) for row in scored)


def check_train_from_table(rows, tables):
    (row,) = rows
    assert row.input_rows == len(tables.employees)
    assert_holdout(row, tables.holdout)


def check_train_then_answer_requests(rows, tables):
    payloads = {
        row["request_id"]: row["payload"] for row in tables.read("score_requests")
    }
    assert sorted(row.request_id for row in rows) == sorted(payloads)
    codes = by_hand.fit_codes(tables.train)
    scored = []
    for response in rows:
        payload = payloads[response.request_id]
        assert response.status == status(payload, codes)
        if response.status == "ok":
            assert response.row_count == len(response.predictions)
            scored += zip(
                parse_submitted_rows(payload), response.predictions, strict=True
            )
        else:
            assert (response.row_count, response.predictions) == (None, None)
    assert_overtime_scores_higher(scored)


def check_stream_retrain_and_serve(rows, tables):
    payloads = {
        row["request_id"]: row["payload"] for row in tables.read("score_requests")
    }
    assert sorted(row.request_id for row in rows) == sorted(payloads)
    final_codes = by_hand.fit_codes(tables.train)
    scored = defaultdict(list)
    for response in rows:
        payload = payloads[response.request_id]
        if response.model_version == 2 or response.status != "error":
            assert response.status == status(payload, final_codes)
        if response.status == "ok":
            scored[response.model_version] += zip(
                parse_submitted_rows(payload), response.predictions, strict=True
            )
    assert set(scored) == {1, 2}
    for version_scores in scored.values():
        assert_overtime_scores_higher(version_scores)


def check_retrain_replace_model(rows, tables):
    snapshots = {row["snapshot_id"]: row for row in tables.read("staff_snapshots")}
    assert sorted(row.snapshot_id for row in rows) == sorted(snapshots)
    codes = by_hand.fit_codes(tables.usable_lines + tables.usable)
    for row in rows:
        assert row.scorable == bool(by_hand.vector(snapshots[row.snapshot_id], codes))
        assert row.scorable == (row.prediction is not None)
    assert_overtime_scores_higher(
        [(snapshots[row.snapshot_id], row.prediction) for row in rows if row.scorable]
    )


def assert_one_row_per_usable_record(rows, tables):
    expected = ((row["record_id"], by_hand.label(row)) for row in tables.usable)
    duck.assert_same_rows(((row.record_id, row.label) for row in rows), expected)


def check_bare_forest_save_load(rows, tables):
    assert_one_row_per_usable_record(rows, tables)
    assert all(0 <= row.prediction_before == row.prediction_after <= 1 for row in rows)
    rmse = by_hand.rmse((row.prediction_after, row.label) for row in rows)
    assert rmse < 0.95 * tables.label_deviation


def check_forest_fit_nodes(rows, tables):
    forest = Forest.from_rows(rows)
    row_count = len(tables.usable)
    assert len(forest.rows()) == len(rows)
    assert len(set(forest.trees)) == 10 and forest.depth == 5
    assert all(
        abs(tree.weight - row_count) <= 5 * math.sqrt(row_count)
        for tree in forest.trees
    )
    for node in forest.splits:
        left, right = node.children
        assert node.kind == ("category" if node.slot >= 30 else "threshold")
        assert (
            left.weight > 0
            and right.weight > 0
            and left.weight + right.weight == node.weight
        )
        weighted_sum = left.mean * left.weight + right.mean * right.weight
        assert node.mean == pytest.approx(weighted_sum / node.weight)
    codes = by_hand.fit_codes(tables.usable)
    rmse = by_hand.rmse(
        (by_hand.score(forest, by_hand.vector(row, codes)), by_hand.label(row))
        for row in tables.usable
    )
    assert rmse < 0.95 * tables.label_deviation


def check_forest_feature_importance(rows, _):
    assert [row.col_name for row in sorted(rows)] == list(STAFF_SPEC.features)
    ranked = sorted(rows, key=lambda row: (-row.importance, row.slot))
    assert [row.importance_rank for row in ranked] == list(range(1, 34))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert "over_time" in [row.col_name for row in ranked[:2]]
    assert [row.importance for row in rows if row.col_name == "employee_count"] == [0]


def check_forest_out_of_bag(rows, tables):
    assert_one_row_per_usable_record(rows, tables)
    assert all((row.prediction is None) == (row.unused_trees == 0) for row in rows)
    assert 3.5 < fmean(row.unused_trees for row in rows) < 3.9
    rmse = by_hand.rmse((row.prediction, row.label) for row in rows if row.unused_trees)
    assert rmse < 0.95 * tables.label_deviation


def check_forest_per_department(rows, tables):
    train_by_dept = defaultdict(list)
    valid_by_dept = defaultdict(list)
    for rows_by_dept, split_rows in (
        (train_by_dept, tables.train),
        (valid_by_dept, tables.valid),
    ):
        for row in split_rows:
            rows_by_dept[row["department"]].append(row)
    eligible_depts = [
        name for name, group in train_by_dept.items() if len(group) >= 100
    ]
    assert sorted(row.department for row in rows) == sorted(eligible_depts)
    for row in rows:
        expected = by_hand.holdout(
            train_by_dept[row.department], valid_by_dept[row.department]
        )
        assert_holdout(row, expected, gain=math.inf)
    assert (
        sum(row.scored_rows * (row.rmse**2 - row.baseline_rmse**2) for row in rows) < 0
    )


def check_cross_validate_forest(rows, tables):
    assert [row.fold_no for row in rows] == list(range(5))
    for row in rows:
        start, end = 2_000 * row.fold_no, 2_000 * (row.fold_no + 1)
        before, fold, after = (
            by_hand.filter_by_bucket_range(tables.usable, *bucket_range)
            for bucket_range in ((0, start), (start, end), (end, 10_000))
        )
        assert_holdout(row, by_hand.holdout(before + after, fold))


def check_learning_curve(rows, tables):
    assert [row.bucket_limit for row in rows] == [1_000, 2_000, 4_000, 8_000]
    for row in rows:
        train_rows = by_hand.filter_by_bucket_range(tables.train, 0, row.bucket_limit)
        max_rmse_ratio = 0.95 if len(train_rows) >= 1_500 else math.inf
        assert_holdout(row, by_hand.holdout(train_rows, tables.valid), max_rmse_ratio)
        assert row.train_rmse < pstdev(map(by_hand.label, train_rows))
    assert rows[0].train_rmse < rows[0].rmse


def check_compare_feature_sets(rows, tables):
    feature_counts = {row.feature_set: row.feature_count for row in rows}
    assert feature_counts == {"all": 33, "no_identifier": 32, "no_personal": 29}
    for row in rows:
        assert_holdout(row, tables.holdout)


def check_compare_learners(rows, tables):
    scorable = by_hand.scorable(tables.valid, by_hand.fit_codes(tables.train))
    rmses = {row.learner: row.rmse for row in rows}
    assert (
        sorted(rmses) == ["boosted", "forest", "linear"]
        and len(set(rmses.values())) == 3
    )
    for learner, rmse in rmses.items():
        learner_rows = [row for row in rows if row.learner == learner]
        expected = ((row["record_id"], by_hand.label(row)) for row in scorable)
        duck.assert_same_rows((row[1:3] for row in learner_rows), expected)
        assert all(0 <= row.prediction <= 1 for row in learner_rows)
        assert {row[4:] for row in learner_rows} == {
            (rmse, rmse == min(rmses.values()))
        }
        assert rmse == pytest.approx(
            by_hand.rmse((row.prediction, row.label) for row in learner_rows)
        )
        assert rmse < 0.95 * tables.holdout["baseline_rmse"]


def check_score_with_user_chains(rows, tables):
    snapshots = {row["snapshot_id"]: row for row in tables.read("staff_snapshots")}
    codes = by_hand.fit_codes(tables.usable)
    assert sorted(row[:2] for row in rows) == sorted(
        product(["custom", "stock"], snapshots)
    )
    for row in rows:
        assert row.prediction_before == row.prediction_after
        assert row.scorable == bool(by_hand.vector(snapshots[row.snapshot_id], codes))
        assert row.scorable == (row.prediction_after is not None)
    for pipeline_kind in ("custom", "stock"):
        scored = (
            row for row in rows if row.scorable and row.chain_kind == pipeline_kind
        )
        assert_overtime_scores_higher(
            [(snapshots[row[1]], row.prediction_after) for row in scored]
        )


def check_recalibrate_scores(rows, tables):
    labels_by_score = defaultdict(list)
    for row in tables.select(
        f"{inputs_sql.with_scores(inputs_sql.LABELLED)} FROM scorable"
    ):
        labels_by_score[row["prediction"]].append(row["label"])
    scores = sorted(labels_by_score)
    probabilities = by_hand.isotonic_regression(
        [labels_by_score[score] for score in scores]
    )
    scored_snapshots = tables.select(
        f"{inputs_sql.with_scores(inputs_sql.SNAPSHOTS)} FROM scored"
    )
    expected = [
        (
            key,
            score,
            None if score is None else float(np.interp(score, scores, probabilities)),
        )
        for key, score in (
            (row["snapshot_id"], row["prediction"]) for row in scored_snapshots
        )
    ]
    duck.assert_same_rows(rows, expected)


def check_tune_forest_grid(rows, tables):
    assert [row[:2] for row in rows] == list(product((10, 30), (3, 5, 8)))
    best = min(rows, key=lambda row: row.rmse)
    for row in rows:
        assert row.is_best == (row is best)
        assert_holdout(row, tables.holdout, gain=0.92 if row.is_best else 1)


def check_grow_forest_until_stable(rows, tables):
    assert [row.num_trees for row in rows] == list(range(10, 10 * len(rows) + 1, 10))
    assert [row for row in rows if row.is_last] == rows[-1:]
    *gains, last_gain = (
        before.rmse - after.rmse for before, after in zip(rows, rows[1:])
    )
    assert all(gain >= 0.0005 for gain in gains)
    assert last_gain < 0.0005 or rows[-1].num_trees == 60
    for row in rows:
        assert_holdout(row, tables.holdout)


def check_backward_feature_elimination(rows, tables):
    feature_indices = list(range(33))
    for round_no in range(1, 6):
        round_rows = [row for row in rows if row.round_no == round_no]
        assert (
            sorted(row.slot for row in round_rows) == feature_indices
            and OVER_TIME_INDEX in feature_indices
        )
        assert sum(row.importance for row in round_rows) == pytest.approx(1)
        (rmse,) = {row.rmse for row in round_rows}
        assert rmse < tables.holdout["baseline_rmse"]
        ranked = sorted(round_rows, key=lambda row: (-row.importance, row.slot))
        feature_indices = sorted(row.slot for row in ranked[:-7])
    assert len(rows) == 95


def check_promote_if_better(rows, tables):
    validation_sql = f"{inputs_sql.USABLE} AND {inputs_sql.BUCKET} >= 8000"
    scored = tables.select(f"{inputs_sql.with_scores(validation_sql)} FROM scorable")
    common_rows = by_hand.scorable(scored, by_hand.fit_codes(tables.train))
    saved, new = rows
    assert (saved.contender, new.contender) == ("saved", "new")
    assert saved.scored_rows == new.scored_rows == len(common_rows)
    rmse = by_hand.rmse((row["prediction"], row["label"]) for row in common_rows)
    assert saved.rmse == saved.saved_rmse == new.saved_rmse == pytest.approx(rmse)
    assert new.kept == (new.rmse < saved.rmse) != saved.kept
    assert new.rmse < 1.1 * saved.rmse


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in dict(globals()).items()
    if name.startswith("check_")
}


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def runs(request, spark, start_ahead):
    data_dir = request.getfixturevalue(request.param)
    return start_ahead(
        lambda name: all_queries()[name](spark, data_dir).collect()
    ), Tables(data_dir)


@pytest.mark.parametrize("name", CHECKS)
def test_query(runs, name):
    results, tables = runs
    CHECKS[name](results[name].result(), tables)
