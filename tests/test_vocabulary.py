"""Tests for in-memory and table-backed category vocabularies."""

import pytest
from pyspark.errors import PySparkException

from tabforest import CategoryIndexer, load_model, save_model
from tabforest.operators.vocabulary import InlineIndexerModel, TableIndexerModel
from tabforest.sources.tables import create_local_df

TRAINING_VALUES = ["b", "\U0001f600", "c", "c", None, None, None, "", "\uff21", "B"]
EXPECTED_INDICES = {"c": 0, "": 1, "B": 2, "b": 3, "\uff21": 4, "\U0001f600": 5}


def make_text_df(spark, values):
    return create_local_df(spark, zip(values), "text string")


@pytest.fixture(scope="module", params=[InlineIndexerModel, TableIndexerModel])
def indexer(request, spark):
    max_inline = (
        len(EXPECTED_INDICES)
        if request.param is InlineIndexerModel
        else len(EXPECTED_INDICES) - 1
    )
    model = CategoryIndexer(["text"], maxInline=max_inline).fit(
        make_text_df(spark, TRAINING_VALUES)
    )
    assert type(model) is request.param
    return model


def test_orders_by_descending_frequency_then_code_point(spark, indexer):
    assert (
        dict(indexer.transform(make_text_df(spark, EXPECTED_INDICES)).collect())
        == EXPECTED_INDICES
    )


@pytest.mark.parametrize("value", ["unseen", None])
def test_null_or_unseen_value_raises_by_default(spark, indexer, value):
    with pytest.raises(PySparkException, match="no index for"):
        indexer.transform(make_text_df(spark, ["b", value])).collect()


@pytest.mark.parametrize(
    ("handling", "others"),
    [("keep", {"z": 6, None: 6}), ("null", {"z": None, None: None}), ("skip", {})],
)
def test_handle_invalid_modes_apply_to_null_and_unseen_values(
    spark, indexer, handling, others
):
    indexed_df = indexer.transform(
        make_text_df(spark, ["b", "z", None]), {indexer.handleInvalid: handling}
    )
    assert dict(indexed_df.collect()) == {"b": 3} | others


def test_loaded_vocabulary_is_not_refitted(spark, indexer, tmp_path):
    save_model(spark, indexer, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (
        dict(
            loaded.transform(
                make_text_df(spark, [*EXPECTED_INDICES, "b", "b"])
            ).collect()
        )
        == EXPECTED_INDICES
    )


def test_large_skewed_vocabulary_has_contiguous_indices(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'hot', lpad(id, 5, '0')) AS many", "string(id % 2) AS few"
    )
    model = CategoryIndexer(["many", "few"]).fit(df)
    assert isinstance(model, TableIndexerModel)
    rows = model.transform(df).collect()
    expected_vocab = ["hot", *(f"{i:05d}" for i in range(30_000) if i % 3)]
    assert len(rows) == 30_000
    assert all(expected_vocab[int(row.many_idx)] == row.many for row in rows)
    assert all(row.few_idx == int(row.few) for row in rows)
