"""Tests for training job logging, model persistence and handling of insufficient data."""

import logging
from dataclasses import replace

import pytest

from tabforest import (
    ModelError,
    NoTrainingRowsError,
    SchemaError,
    load_model,
    open_model,
    save_model,
    train,
)
from tabforest.operators.labels import usable_rows
from tabforest.plans import selection
from tabforest.plans.group_models import GroupModels
from tabforest.plans.training import fit_model, label_and_split
from tabforest.presets import ORDER_SPEC, STAFF_SPEC
from tabforest.queries.inputs import read_customer_orders, read_staff_exports
from tabforest.queries.training import retrain_replace_model
from tabforest.sources.tables import read_table
from tests import by_hand, made_up

KEY = "employee_number"


@pytest.fixture(scope="module")
def records(spark, odd_dir):
    return read_table(spark, odd_dir, "employees")


@pytest.fixture(scope="module")
def split(records):
    return label_and_split(records, STAFF_SPEC, KEY)


@pytest.fixture(scope="module")
def valid(odd_tables):
    return by_hand.filter_by_bucket_range(
        by_hand.usable(odd_tables["employees"]), 8_000, 10_000
    )


@pytest.fixture(scope="module")
def training(odd_tables):
    return by_hand.filter_by_bucket_range(
        by_hand.usable(odd_tables["employees"]), 0, 8_000
    )


def compute_saved_model_rmse(spark, model_dir, rows) -> float:
    return compute_model_rmse(load_model(spark, str(model_dir)), rows)


def compute_model_rmse(model, rows) -> float:
    codes, forest = model.codes, model.forest
    return by_hand.rmse(
        (by_hand.score(forest, by_hand.vector(row, codes)), by_hand.label(row))
        for row in by_hand.scorable(rows, codes)
    )


def test_saved_model_matches_validated_model(
    spark, records, training, valid, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tabforest"):
        run = train(records, STAFF_SPEC, str(tmp_path), KEY)
    assert run.assessment.rmse == pytest.approx(
        compute_saved_model_rmse(spark, tmp_path, valid)
    )
    assert f"validation RMSE {run.assessment.rmse}" in caplog.text
    assert (
        f"set aside {records.count() - len(training) - len(valid)} unusable"
        in caplog.text
    )

    loaded = load_model(spark, str(tmp_path))
    assert loaded.codes == by_hand.fit_codes(training)
    assert (
        loaded.transform(records.drop("attrition")).dropna(subset="prediction").count()
        > 0
    )
    assert train(records, STAFF_SPEC, str(tmp_path), KEY).model.forest == loaded.forest


def test_training_on_multi_file_table_is_deterministic(
    spark, odd_tables, training, valid, tmp_path
):
    for file_index in range(24):
        file_rows = odd_tables["employees"][file_index::24]
        made_up.write_file(
            "employees", file_rows, tmp_path / "records" / f"{file_index}.parquet"
        )
    df = spark.read.parquet(str(tmp_path / "records"))
    model_dir = str(tmp_path / "model")
    first, second = (train(df, STAFF_SPEC, model_dir, KEY) for _ in range(2))
    assert first.rows.inputFiles() == df.inputFiles()
    assert first.model.forest == second.model.forest
    assert first.assessment[1:5] == pytest.approx(
        tuple(by_hand.holdout(training, valid).values())
    )
    assert first.assessment.rmse < 0.95 * first.assessment.baseline_rmse


def test_failed_training_raises_and_preserves_existing_model(
    spark, records, model, tmp_path
):
    save_model(spark, model, str(tmp_path))
    with pytest.raises(NoTrainingRowsError):
        train(records.filter("attrition IS NULL"), STAFF_SPEC, str(tmp_path))
    with pytest.raises(SchemaError, match="attrition"):
        train(records.drop("attrition"), STAFF_SPEC, str(tmp_path))
    assert load_model(spark, str(tmp_path)).forest == model.forest


def test_single_training_row_yields_constant_model_and_null_metrics(
    spark, training, tmp_path
):
    run = train(
        made_up.create_df(spark, "employees", training[:1]),
        STAFF_SPEC,
        str(tmp_path),
        KEY,
    )
    assert run.assessment == (1, 1, 0, 0, None, None, None)
    scores = [row.prediction for row in run.model.transform(run.rows).collect()]
    assert scores == [by_hand.label(training[0])]


def test_map_array_and_date_columns_pass_through_training_and_scoring(
    records, tmp_path
):
    extra_cols = [
        "map('id', record_id) AS tags",
        "array(age) AS ages",
        "DATE'2025-01-01' AS day",
    ]
    df = records.selectExpr("*", *extra_cols).withColumnRenamed("job_role", "JOB_ROLE")
    run = train(df, STAFF_SPEC, str(tmp_path), KEY, numTrees=1)
    scored_df = run.model.transform(run.rows)
    assert scored_df.columns == [*run.rows.columns, "prediction"]
    assert all(row.tags == {"id": row.record_id} for row in scored_df.collect())


def test_grid_search_saves_best_model(spark, split, valid, tmp_path):
    report = selection.tune_grid(split, STAFF_SPEC, str(tmp_path), (2, 6), (1, 4))
    (best,) = report.filter("is_best").collect()
    forest = load_model(spark, str(tmp_path)).forest
    assert (len(forest.trees), forest.depth) == (best.num_trees, best.max_depth)
    assert best.rmse == pytest.approx(compute_saved_model_rmse(spark, tmp_path, valid))


def test_grow_until_stable_stops_at_tree_limit_and_saves_best_model(
    spark, split, valid, tmp_path
):
    report = selection.grow_until_stable(
        split, STAFF_SPEC, str(tmp_path), 2, 6, -1
    ).collect()
    assert [(row.num_trees, row.is_last) for row in report] == [
        (2, False),
        (4, False),
        (6, True),
    ]
    assert len({row.rmse for row in report}) == 3
    assert min(row.rmse for row in report) == pytest.approx(
        compute_saved_model_rmse(spark, tmp_path, valid)
    )


def test_group_models_are_saved_separately(spark, split, training, valid, tmp_path):
    df = split.filter("department IN ('Legal, Risk', '品質', 'depot')")
    report = GroupModels(spark, str(tmp_path), STAFF_SPEC).train(df, "department")
    results = report.collect()
    assert sorted(row.department for row in results) == ["Legal, Risk", "品質"]
    models = GroupModels(spark, str(tmp_path), STAFF_SPEC)
    for result in results:
        group_train_rows, group_valid_rows = (
            [row for row in split_rows if row["department"] == result.department]
            for split_rows in (training, valid)
        )
        expected = by_hand.holdout(group_train_rows, group_valid_rows)
        assert result[1:4] == pytest.approx(
            [expected[name] for name in report.columns[1:4]]
        )
        loaded = models.load(result.department)
        assert (
            load_model(spark, models.folder_of(result.department)).forest
            == loaded.forest
        )
        assert loaded.codes == by_hand.fit_codes(group_train_rows)
        assert (len(set(loaded.forest.trees)), loaded.forest.depth) == (10, 5)
        assert result.rmse == pytest.approx(
            compute_model_rmse(loaded, group_valid_rows)
        )
        assert result.rmse < 0.95 * result.baseline_rmse
    with pytest.raises(ModelError, match="no model for 'depot'"):
        models.load("depot")


def test_group_model_fit_excludes_validation_rows(spark, split, tmp_path):
    models = GroupModels(spark, str(tmp_path), STAFF_SPEC)
    df = split.filter("gender = 'Female'")
    models.train(df, "gender")
    forest = models.load("Female").forest
    report = models.train(df.filter("split_name = 'train'"), "gender", parallel_fits=1)
    assert models.load("Female").forest == forest
    assert [row[2:] for row in report.collect()] == [(0, None, None)]


def test_best_learner_is_saved_and_scores_unlabelled_rows(
    spark, records, split, tmp_path
):
    report = selection.compare_learners(split, STAFF_SPEC, "record_id", str(tmp_path))
    best = dict(report.filter("is_best").select("record_id", "prediction").collect())
    scored_df = open_model(spark, str(tmp_path)).transform(records.drop("attrition"))
    assert (
        best
        and best.items()
        < dict(scored_df.select("record_id", "prediction").collect()).items()
    )


def test_each_learner_fits_all_training_rows_in_bounded_partitions(
    split, training, fitted_partitions, tmp_path, monkeypatch
):
    monkeypatch.setattr("tabforest.operators.forest.ROWS_PER_FIT_TASK", 1_000)
    selection.compare_learners(
        split.coalesce(1), STAFF_SPEC, "record_id", str(tmp_path)
    )
    assert list(map(sum, fitted_partitions)) == [len(training)] * 3
    assert max(map(max, fitted_partitions)) <= 1_000 < len(training)


def test_retraining_rebalances_exports_and_records_into_bounded_partitions(
    spark, odd_dir, odd_tables, fitted_partitions, monkeypatch
):
    monkeypatch.setattr("tabforest.operators.forest.ROWS_PER_FIT_TASK", 500)
    retrain_replace_model(spark, odd_dir)
    export_count = usable_rows(read_staff_exports(spark, odd_dir), STAFF_SPEC).count()
    record_count = len(by_hand.usable(odd_tables["employees"]))
    assert list(map(sum, fitted_partitions)) == [
        export_count,
        export_count + record_count,
    ]
    assert max(map(max, fitted_partitions)) <= 500 < record_count


def test_promotion_saves_better_model_to_serving_dir(
    spark, records, split, model, tmp_path, caplog
):
    # Deliberate data leakage: fitting on the validation rows makes this model outperform
    # any candidate fitted on the training split alone.
    leaky_model = fit_model(usable_rows(records, STAFF_SPEC), STAFF_SPEC, maxDepth=9)
    for saved, winner in ((model, "new"), (leaky_model, "saved")):
        with caplog.at_level(logging.INFO, "tabforest"):
            report = selection.promote_if_better(
                split, STAFF_SPEC, saved, str(tmp_path)
            )
        assert [row.contender for row in report.collect() if row.kept] == [winner]
        assert f"keeping the {winner} model" in caplog.text
        assert (load_model(spark, str(tmp_path)).forest == saved.forest) == (
            winner == "saved"
        )


@pytest.mark.parametrize("only_side", ["train", "valid"])
def test_no_new_model_is_selected_without_scored_rows(
    split, model, tmp_path, only_side
):
    df = split.filter(split.split_name == only_side)
    model_dir = str(tmp_path)
    tuning_report = selection.tune_grid(df, STAFF_SPEC, model_dir, (2,), (1, 2))
    assert [row[2:] for row in tuning_report.collect()] == [(0, None, None, False)] * 2
    assert (
        selection.grow_until_stable(df, STAFF_SPEC, model_dir, step=2).collect() == []
    )
    assert (
        selection.compare_learners(df, STAFF_SPEC, "record_id", model_dir).collect()
        == []
    )
    assert selection.promote_if_better(df, STAFF_SPEC, model, model_dir).collect() == [
        ("saved", 0, None, None, True),
        ("new", 0, None, None, False),
    ]


def test_training_pipeline_learns_synthetic_label_on_orders(spark, odd_dir, tmp_path):
    # Derive a synthetic label from a category and a numeric threshold.
    label_expr = "int(o_orderpriority = '1-URGENT' OR o_totalprice > 400000) AS outcome"
    orders_df = read_customer_orders(spark, odd_dir).selectExpr("*", label_expr)
    run = train(
        orders_df, replace(ORDER_SPEC, target="outcome"), str(tmp_path), "row_id"
    )
    scored_df = (
        open_model(spark, str(tmp_path))
        .transform(orders_df)
        .dropna(subset="prediction")
    )
    holdout_rows = [
        row for row in scored_df.collect() if by_hand.bucket(row.row_id) >= 8_000
    ]
    rmse = by_hand.rmse((row.prediction, row.outcome) for row in holdout_rows)
    assert run.assessment.scored_rows == len(holdout_rows)
    assert run.assessment.rmse == pytest.approx(rmse)
    assert rmse < 0.6 * run.assessment.baseline_rmse
