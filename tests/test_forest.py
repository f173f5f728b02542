"""Tests for forest training and inference."""

import math
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tabforest import (
    ForestModel,
    ForestRegressor,
    FullModel,
    ModelError,
    SchemaError,
    load_model,
)
from tabforest.operators import tree_outputs
from tabforest.operators.forest import FOREST_SETTINGS
from tabforest.operators.labels import usable_rows
from tabforest.operators.learners import (
    BOOSTING_SETTINGS,
    fit_boosted_trees,
    fit_least_squares,
)
from tabforest.operators.stages import as_ml_vector
from tabforest.plans.training import fit_encoders, fit_model
from tabforest.presets import STAFF_SPEC
from tabforest.sources.scratch import materialize
from tabforest.sources.tables import create_local_df
from tabforest.spec import FeatureSpec
from tabforest.trees import Forest, Node
from tests import by_hand, made_up


@pytest.fixture(scope="module")
def records(spark, odd_tables):
    return made_up.create_df(spark, "employees", odd_tables["employees"])


@pytest.fixture(scope="module")
def points(records):
    valid_df = usable_rows(records, STAFF_SPEC)
    encoded_df = fit_encoders(valid_df, STAFF_SPEC).transform(valid_df)
    return materialize(encoded_df.select("record_id", "label", "features").coalesce(1))


@pytest.fixture(params=["compiled", "walked"])
def either_way(request, monkeypatch):
    if request.param == "walked":
        monkeypatch.setattr(tree_outputs, "MAX_COMPILED_SPLITS", -1)


def predictions(scored_df) -> dict:
    return dict(scored_df.select("record_id", "prediction").collect())


def test_predictions_and_importances_match_mllib(spark, points, tmp_path):
    vector_df = as_ml_vector(points)
    mllib_model = RandomForestRegressor(**FOREST_SETTINGS).fit(vector_df)
    expected = pytest.approx(predictions(mllib_model.transform(vector_df)), abs=1e-12)
    forest_model = ForestRegressor().fit(points)
    assert predictions(forest_model.transform(points)) == expected
    importances = dict(enumerate(mllib_model.featureImportances.toArray()))
    assert forest_model.forest.importances(range(33)) == pytest.approx(importances)

    mllib_model.save(str(tmp_path / "mllib"))
    assert (
        predictions(load_model(spark, str(tmp_path / "mllib")).transform(vector_df))
        == expected
    )


@pytest.mark.usefixtures("either_way")
def test_predictions_match_reference_tree_traversal(records, odd_tables, model):
    codes, forest = model.codes, model.forest
    expected = {
        row["record_id"]: by_hand.score(forest, by_hand.vector(row, codes))
        for row in odd_tables["employees"]
    }
    assert None in expected.values()
    scored_df = model.transform(records)
    assert scored_df.columns == [*records.columns, "prediction"]
    assert (
        predictions(scored_df)
        == predictions(model.transform_in_steps(records))
        == expected
    )


@pytest.mark.usefixtures("either_way")
def test_high_cardinality_categorical_splits(spark):
    rng = random.Random(1)
    subsets = [
        (),
        (0,),
        (62, 63, 64, 125, 126),
        *(rng.sample(range(200), 90) for _ in range(17)),
    ]
    leaves = (Node(1.0), Node(0.0))
    forest = Forest(
        tuple(Node(0.5, 0, "category", 0, 0, tuple(codes), leaves) for codes in subsets)
    )
    df = spark.range(210).selectExpr("double(id) AS code")
    for code, outputs in tree_outputs.with_tree_outputs(df, forest, ["code"]).collect():
        assert outputs == [code in subset for subset in subsets]
    for code, mean in tree_outputs.with_predictions(
        df, {"mean": forest}, ["code"]
    ).collect():
        assert mean == by_hand.score(forest, [code])


@pytest.mark.usefixtures("either_way")
def test_threshold_is_left_inclusive_and_missing_values_predict_null(spark):
    stump = Node(0.5, 0, "threshold", 0, 2.0, (), (Node(0.0), Node(1.0)))
    vectors = [[2.0], [2.0000001], [float("-inf")], [float("nan")], [None], None]
    df = create_local_df(spark, zip(vectors), "features array<double>")
    scored_df = ForestModel(Forest((stump, Node(0.5)))).transform(df)
    assert [row.prediction for row in scored_df.collect()] == [
        0.25,
        0.75,
        0.25,
        None,
        None,
        None,
    ]


def test_prediction_is_independent_of_other_rows(records, model):
    subset_scores = predictions(
        model.transform(records.filter("record_id <= 5").repartition(3))
    )
    assert subset_scores.items() <= predictions(model.transform(records)).items()


def test_missing_feature_column_raises_schema_error(records, model):
    with pytest.raises(SchemaError, match="daily_rate"):
        model.transform(records.drop("daily_rate"))


def test_full_model_requires_encoders(model):
    with pytest.raises(ModelError, match="bare forest"):
        FullModel(None, model.forest_model)


def test_fit_rejects_null_labels(points):
    with pytest.raises(PySparkException, match="Labels MUST NOT be Null"):
        ForestRegressor().fit(points.withColumn("label", F.nullif("label", F.lit(1))))


def test_splits_use_only_selected_features_and_preserve_feature_types(points):
    forest = ForestRegressor(slots=[14, 17, 32]).fit(points).forest
    split_types = {(node.slot, node.kind) for node in forest.splits}
    assert split_types == {(14, "threshold"), (17, "threshold"), (32, "category")}


def test_fit_splits_large_partition_even_with_identical_rows(spark, fitted_partitions):
    df = spark.range(450_000, numPartitions=1).selectExpr(
        "array(1D) AS features", "1 AS label"
    )
    (tree,) = ForestRegressor(numTrees=1, bootstrap=False).fit(df).forest.trees
    assert fitted_partitions == [[150_000] * 3]
    assert tree.weight == 450_000


def test_repartitioned_fit_is_independent_of_row_order(points, monkeypatch):
    monkeypatch.setattr("tabforest.operators.forest.ROWS_PER_FIT_TASK", 500)
    reversed_df = points.sortWithinPartitions(F.desc("record_id"))
    forest = ForestRegressor().fit(points).forest
    assert ForestRegressor().fit(reversed_df).forest == forest
    assert "category" in {node.kind for node in forest.splits}


def test_truncated_tree_matches_shallower_fit(points):
    params = {"numTrees": 1, "bootstrap": False, "featureSubsetStrategy": "all"}
    deep, shallow = (
        ForestRegressor(maxDepth=depth, **params).fit(points) for depth in (6, 3)
    )
    assert deep.forest.cut(1, 3) == shallow.forest


def test_fit_distinguishes_rare_categories_at_high_cardinality(spark):
    df = spark.range(4_500).selectExpr("string(id % 1500) AS role", "id % 2 AS label")
    model = fit_model(
        df, FeatureSpec(["role"], indexed=["role"]), numTrees=1, bootstrap=False
    )
    assert model.transform(df).filter("prediction = label").count() == 4_500


def test_boosted_tree_predictions_match_mllib(points):
    vector_df = as_ml_vector(points)
    expected_df = GBTRegressor(**BOOSTING_SETTINGS).fit(vector_df).transform(vector_df)
    actual_df = fit_boosted_trees(points).transform(points)
    assert predictions(actual_df) == pytest.approx(predictions(expected_df), abs=1e-12)


def test_least_squares_recovers_linear_and_categorical_effects(spark):
    df = spark.range(300).selectExpr(
        "id + 1e12 AS large",
        "1 AS constant",
        "string(id % 3) AS role",
        "2 + id / 100 + array(0.5, -3, 1)[id % 3] AS label",
    )
    spec = FeatureSpec(["large", "constant", "role"], indexed=["role"])
    encoded_df = fit_encoders(df, spec).transform(df)
    for row in fit_least_squares(encoded_df).transform(encoded_df).collect():
        assert row.prediction == pytest.approx(row.label, abs=1e-3)


def test_node_table_round_trip(model):
    rows = model.forest.rows()
    random.Random(1).shuffle(rows)
    assert Forest.from_rows(rows) == model.forest


def test_forest_without_splits_has_zero_feature_importances():
    assert Forest((Node(0.2, 10.0),)).importances(range(2)) == {0: 0.0, 1: 0.0}
