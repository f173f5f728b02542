"""Tests for saving and loading stages, pipelines and models."""

import json
import sys
from datetime import datetime

import pytest
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import Binarizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tabforest import (
    ColumnDropper,
    FeatureAssembler,
    FeatureSpec,
    ForestModel,
    ForestRegressor,
    FullModel,
    ModelError,
    Stage,
    answer,
    feature_pipeline,
    load_model,
    open_model,
    save_model,
)
from tabforest.operators import vocabulary
from tabforest.operators.labels import usable_rows
from tabforest.operators.stages import stage_param
from tabforest.plans.training import fit_model
from tabforest.presets import SCORING_SCHEMA, STAFF_SPEC
from tabforest.queries import (
    monitoring,
    monitoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from tabforest.sources import catalog
from tabforest.sources.tables import read_table
from tests.duck import assert_matches_sql, assert_same_rows


class Capper(Stage, Transformer):
    """Example custom stage that adds a `capped` column with `id` clipped to `limit`."""

    limit = stage_param("limit", "the greatest value to let through", int)

    def _transform(self, dataset):
        return dataset.withColumn(
            "capped", F.least("id", F.lit(self.getOrDefault(self.limit)))
        )


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "model")


def save_and_reload(spark, stage, model_dir):
    save_model(spark, stage, model_dir)
    return load_model(spark, model_dir)


def test_load_distinguishes_full_and_forest_only_models(spark, model, folder):
    full = save_and_reload(spark, model, folder)
    assert (type(full), full.forest, full.codes) == (
        FullModel,
        model.forest,
        model.codes,
    )
    forest_only = save_and_reload(spark, model.forest_model, folder)
    assert (type(forest_only), forest_only.forest) == (ForestModel, model.forest)


def test_opening_forest_only_model_requires_encoders(spark, model, folder):
    save_model(spark, model.forest_model, folder)
    with pytest.raises(ModelError, match="bare forest"):
        open_model(spark, folder)
    save_model(spark, model.encoders, f"{folder}-encoders")
    assert open_model(spark, folder, f"{folder}-encoders").codes == model.codes


def test_nested_pipeline_round_trip_preserves_custom_stage_order(spark, folder):
    inner = PipelineModel([Capper(limit=1), ColumnDropper(["id"])])
    loaded = save_and_reload(
        spark, PipelineModel([PipelineModel([inner]), FeatureAssembler()]), folder
    )
    assert [type(stage) for stage in loaded.stages[0].stages[0].stages] == [
        Capper,
        ColumnDropper,
    ]
    assert loaded.transform(spark.range(3)).collect() == [
        (0, [0.0]),
        (1, [1.0]),
        (1, [1.0]),
    ]


def test_full_model_supports_feature_derived_by_custom_stage(spark, folder):
    df = spark.range(100).selectExpr("id", "int(id >= 50) AS label")
    encoders = PipelineModel([Capper(limit=50), FeatureAssembler(["capped"])])
    forest = ForestRegressor(bootstrap=False, maxBins=100).fit(encoders.transform(df))
    scored_df = save_and_reload(spark, FullModel(encoders, forest), folder).transform(
        df
    )
    assert all(label == prediction for _, label, prediction in scored_df.collect())


def test_unfitted_pipeline_round_trip_preserves_params(spark, folder):
    pipeline = Pipeline(
        stages=[feature_pipeline(STAFF_SPEC), ForestRegressor(numTrees=3)]
    )
    preprocessor, regressor = save_and_reload(spark, pipeline, folder).getStages()
    assert len(preprocessor.getStages()) == len(
        feature_pipeline(STAFF_SPEC).getStages()
    )
    assert regressor.getOrDefault(regressor.settings)["numTrees"] == 3


def test_pipeline_round_trip_supports_mllib_stages(spark, folder):
    df = spark.range(40).selectExpr("id", "string(id % 3) AS text", "id % 2 AS label")
    stages = [
        Capper(limit=20),
        StringIndexer(inputCol="text", outputCol="index"),
        VectorAssembler(inputCols=["capped", "index"], outputCol="features"),
        RandomForestRegressor(numTrees=2, seed=1),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    loaded = save_and_reload(spark, fitted, folder)
    assert loaded.transform(df).collect() == fitted.transform(df).collect()


def test_interrupted_save_keeps_previous_model_and_retry_replaces_it(
    spark, folder, crashing
):
    def load_saved_limit() -> int:
        return load_model(spark, folder).getOrDefault("limit")

    with crashing():
        save_model(spark, Capper(limit=1), folder)
    with pytest.raises(ModelError, match="no complete model"):
        load_saved_limit()
    save_model(spark, Capper(limit=2), folder)
    with crashing():
        save_model(spark, Capper(limit=3), folder)
    assert load_saved_limit() == 2
    save_model(spark, Capper(limit=3), folder)
    assert load_saved_limit() == 3


def test_unknown_stage_type_is_neither_saved_nor_imported(spark, tmp_path, folder):
    with pytest.raises(ModelError, match="not a known kind"):
        save_model(spark, PipelineModel([Binarizer()]), folder)
    version = save_model(spark, ColumnDropper(), folder)
    # Simulate a tampered model file that references a module with import-time side effects.
    version_dir = tmp_path / "model" / str(version)
    (version_dir / ".model.json.crc").unlink()
    (version_dir / "model.json").write_text(
        json.dumps({"kind": "this.Stage", "params": {}})
    )
    with pytest.raises(ModelError, match="not a known kind"):
        load_model(spark, folder)
    assert "this" not in sys.modules


def test_retention_keeps_three_versions_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for limit in range(6):
        save_model(spark, Capper(limit=limit), str(tmp_path))
    assert (
        len(list(tmp_path.glob("*/model.json"))) == 3
        and (tmp_path / "notes.txt").exists()
    )
    assert load_model(spark, str(tmp_path)).getOrDefault("limit") == 5


def test_strict_pipeline_saved_in_mllib_format_supports_scoring_and_serving(
    spark, odd_dir, folder
):
    employees_df = read_table(spark, odd_dir, "employees")
    valid_df = usable_rows(employees_df, STAFF_SPEC)
    fitted = Pipeline(
        stages=[feature_pipeline(STAFF_SPEC), ForestRegressor(numTrees=2)]
    ).fit(valid_df)
    fitted.save(folder)
    loaded = open_model(spark, folder)
    original_scores, loaded_scores = (
        dict(scored_df.select("record_id", "prediction").collect())
        for scored_df in (fitted.transform(valid_df), loaded.transform(employees_df))
    )
    assert (
        original_scores.items() < loaded_scores.items()
        and None in loaded_scores.values()
    )
    responses_df = answer(
        read_table(spark, odd_dir, "score_requests"), loaded, SCORING_SCHEMA
    )
    assert {response.status for response in responses_df.collect()} == {
        "ok",
        "empty",
        "error",
    }


@pytest.mark.parametrize("handling", ["error", "keep"])
def test_loaded_mllib_pipeline_preserves_predictions(spark, folder, handling):
    df = spark.range(90).selectExpr(
        "id", "string(id % 3) AS text", "id % 3 + id / 50 AS label"
    )
    stages = [
        StringIndexer(inputCol="text", outputCol="index", handleInvalid=handling),
        VectorAssembler(inputCols=["id", "index"], outputCol="vector"),
        RandomForestRegressor(featuresCol="vector", numTrees=3, seed=1),
    ]
    fitted = Pipeline(stages=stages).fit(df)
    fitted.save(folder)
    loaded = open_model(spark, folder)
    expected_df = fitted.transform(df).drop("index", "vector")
    assert loaded.transform(df).collect() == expected_df.collect()
    invalid_df = spark.sql(
        "FROM VALUES (1L, 'unseen'), (NULL, '1') AS strange(id, text)"
    )
    has_prediction = [
        row.prediction is not None for row in loaded.transform(invalid_df).collect()
    ]
    assert has_prediction == [handling == "keep", False]


@pytest.mark.parametrize("in_chain", [False, True])
def test_load_rejects_unsupported_mllib_stage(spark, folder, in_chain):
    (PipelineModel([Binarizer()]) if in_chain else Binarizer()).save(folder)
    with pytest.raises(ModelError, match="Binarizer"):
        load_model(spark, folder)


def test_catalog_orders_by_save_time_and_filters_by_model_kind(spark, odd_dir):
    model_catalog = catalog.ModelCatalog(spark, odd_dir)
    entries = (
        model_catalog.newest(),
        model_catalog.newest(skip=1),
        model_catalog.newest("bare"),
    )
    assert [entry.model_id for entry in entries] == [2, 5, 9]
    current, previous, forest_only = model_catalog.load(entries)
    assert forest_only.codes == previous.codes != current.codes
    with pytest.raises(ModelError, match="only 1 bare"):
        model_catalog.newest("bare", skip=1)


def test_catalog_round_trip_ignores_partially_written_models(
    spark, odd_dir, folder, monkeypatch
):
    source_catalog = catalog.ModelCatalog(spark, odd_dir)
    older, newer = source_catalog.load(source_catalog.entries[:2])
    target_catalog = catalog.ModelCatalog(spark, folder)
    target_catalog.add(older, datetime(2025, 3, 1))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(catalog, "CatalogEntry", None)
        target_catalog.add(older, datetime(2025, 3, 2))
    target_catalog.add(newer, datetime(2025, 3, 3))

    assert target_catalog.entries == [
        (1, "full", datetime(2025, 3, 1), 1),
        (3, "full", datetime(2025, 3, 3), 3),
    ]
    current = open_model(spark, folder)
    assert (current.forest, current.codes) == (newer.forest, newer.codes)
    for name in ("saved_models", "model_codes", "forest_nodes"):
        assert (
            read_table(spark, folder, name).dtypes
            == read_table(spark, odd_dir, name).dtypes
        )


def test_large_vocabularies_use_join_and_match_inline_predictions(
    spark, odd_dir, model, monkeypatch
):
    monkeypatch.setattr(catalog, "MAX_INLINE_CATEGORIES", 5)
    snapshots_df = read_table(spark, odd_dir, "staff_snapshots")
    scored_df = open_model(spark, odd_dir).transform(snapshots_df)
    assert any("model_codes" in path for path in scored_df.inputFiles())
    assert_same_rows(scored_df.collect(), model.transform(snapshots_df).collect())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (serving.request_row_faults, serving_sql.REQUEST_ROW_FAULTS),
        (monitoring.unseen_categories, monitoring_sql.UNSEEN_CATEGORIES),
        (monitoring.vocabulary_shift, monitoring_sql.VOCABULARY_SHIFT),
        (streams.stream_daily_scores, streams_sql.STREAM_DAILY_SCORES),
    ],
    ids=["faults", "unseen", "shift", "stream"],
)
def test_reports_match_sql_with_joined_vocabularies(
    spark, odd_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(catalog, "MAX_INLINE_CATEGORIES", 5)
    monkeypatch.setattr(vocabulary, "_FREQUENT_CATEGORIES", 2)
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_high_cardinality_model_can_be_published(spark, folder):
    df = spark.range(6_000).selectExpr("string(id % 3000) AS role", "id % 2 AS label")
    spec = FeatureSpec(["role"], indexed=["role"])
    fitted = fit_model(df, spec, numTrees=1, bootstrap=False)
    catalog.ModelCatalog(spark, folder, spec).add(fitted, datetime(2025, 3, 1))
    assert (
        read_table(spark, folder, "model_codes").select("entry_id").distinct().count()
        == 3_000
    )
    scored_df = open_model(spark, folder, catalog_spec=spec).transform(df)
    assert scored_df.filter("prediction = label").count() == 6_000
