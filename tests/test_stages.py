"""Column dropping, encoding, labelling and feature assembly, individually and as a pipeline."""

import logging

import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from tabforest import (
    CodeBookEncoder,
    ColumnDropper,
    FeatureAssembler,
    FeatureSpec,
    SchemaError,
    feature_pipeline,
    featurize,
)
from tabforest.functions.codes import encode
from tabforest.operators.labels import with_label
from tabforest.operators.stages import as_ml_vector
from tabforest.presets import STAFF_SPEC
from tabforest.sources.tables import create_local_df
from tests import by_hand, made_up

YES_NO_CODES = {"No": 0, "Yes": 1}


@pytest.fixture
def numbers(spark):
    rows = [(1, 0, 2.5), (2, None, 1.0), (3, 4, float("nan"))]
    return create_local_df(spark, rows, "id int, `a.b` int, c double")


def test_dropper_is_idempotent_and_ignores_case_and_missing_columns(numbers):
    dropper = ColumnDropper(["ID", "A.B", "absent"])
    assert dropper.transform(dropper.transform(numbers)).columns == ["c"]


def test_encode_requires_exact_match(spark):
    df = create_local_df(
        spark, zip(["Yes", "No", "yes", "Yes ", "", None]), "answer string"
    )
    codes = df.select(
        encode("answer", YES_NO_CODES), encode(F.col("answer"), {})
    ).collect()
    assert codes == [(1, None), (0, None), *[(None, None)] * 4]


def test_codebook_supports_arbitrary_strings(spark):
    texts = ["", "'", '"', "\\", "${user.name}", "\n", "\0", "\U0001f600", "null"]
    codebook = {text: code for code, text in enumerate(texts)}
    df = create_local_df(spark, zip(texts), "text string")
    assert dict(df.select("text", encode("text", codebook)).collect()) == codebook


def test_encoder_replaces_column_in_place_or_appends_output_column(spark):
    df = create_local_df(spark, [("Yes", 5)], "answer string, other int")
    in_place_df = CodeBookEncoder(YES_NO_CODES, "answer").transform(df)
    assert (in_place_df.columns, in_place_df.collect()) == (
        ["answer", "other"],
        [(1, 5)],
    )
    assert CodeBookEncoder(YES_NO_CODES, "answer", "code").transform(df).collect() == [
        ("Yes", 5, 1)
    ]


def test_encoders_do_not_share_codebook_state():
    first = CodeBookEncoder(YES_NO_CODES, "a")
    second = CodeBookEncoder(YES_NO_CODES, "b")
    first.setCodes({"Maybe": 2})
    second.getCodes().clear()
    assert (first.getCodes(), second.getCodes()) == ({"Maybe": 2}, {"No": 0, "Yes": 1})


def test_label_replaces_target_column(spark):
    df = create_local_df(
        spark, [("Yes", 0.5), ("yes", 1.5)], "left string, size double"
    )
    assert with_label(df, "left", YES_NO_CODES).collect() == [(0.5, 1), (1.5, None)]
    assert with_label(df, "size").dtypes == [("left", "string"), ("label", "double")]


@pytest.mark.parametrize("row_id", [2, 3])
def test_assembler_raises_on_null_or_nan_by_default(numbers, row_id):
    with pytest.raises(PySparkException, match="null or NaN"):
        FeatureAssembler(["c", "a.b"]).transform(
            numbers.filter(numbers.id == row_id)
        ).collect()


def test_assembler_can_skip_invalid_rows_or_emit_null_features(numbers):
    skip_df = FeatureAssembler(["c", "a.b"], handleInvalid="skip").transform(numbers)
    assert skip_df.select("id", "features").collect() == [(1, [2.5, 0.0])]
    null_df = FeatureAssembler(excludeCols=["ID"], handleInvalid="null").transform(
        numbers
    )
    assert [row.features for row in null_df.collect()] == [[0.0, 2.5], None, None]


def test_assembler_rejects_unknown_handle_invalid_mode():
    with pytest.raises(ValueError, match="expected one of"):
        FeatureAssembler(["a"], handleInvalid="ignore")


def test_feature_pipeline_vectors_match_mllib(spark, odd_tables):
    df = made_up.create_df(spark, "employees", by_hand.usable(odd_tables["employees"]))
    actual = as_ml_vector(feature_pipeline(STAFF_SPEC).fit(df).transform(df))
    assert actual.columns == ["record_id", "attrition", "features"]

    for name, codes in STAFF_SPEC.code_books.items():
        encoded_df = df.replace(
            {text: str(code) for text, code in codes.items()}, subset=name
        )
        df = encoded_df.withColumn(name, F.col(name).cast("int"))
    indices = [f"{name}_index" for name in STAFF_SPEC.indexed]
    mllib_pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=list(STAFF_SPEC.indexed), outputCols=indices),
            VectorAssembler(
                inputCols=[*STAFF_SPEC.features[:30], *indices], outputCol="features"
            ),
        ]
    )
    expected = mllib_pipeline.fit(df).transform(df)
    assert dict(actual.drop("attrition").collect()) == dict(
        expected["record_id", "features"].collect()
    )


def test_featurize_quarantines_and_counts_invalid_rows(spark, odd_tables, caplog):
    rows = odd_tables["employees"]
    invalid_count = len(rows) - len(by_hand.usable(rows))
    with caplog.at_level(logging.INFO, "tabforest"):
        result = featurize(
            made_up.create_df(spark, "employees", rows), STAFF_SPEC, ["record_id"]
        )
    assert (
        result.screened.set_aside_rows
        == result.screened.set_aside.count()
        == invalid_count
        > 0
    )
    assert f"set aside {invalid_count} unusable rows" in caplog.text


def test_featurize_does_not_refit_provided_encoders(spark):
    spec = FeatureSpec(["colour"], indexed=["colour"])
    fitted = featurize(create_local_df(spark, zip("aab"), "colour string"), spec)
    new_df = create_local_df(spark, zip("b"), "colour string")
    assert featurize(new_df, spec, encoders=fitted.encoders).vectors.collect() == [
        ([1.0],)
    ]


def test_featurize_rejects_input_missing_feature_column(numbers):
    with pytest.raises(SchemaError, match="weight"):
        featurize(numbers, FeatureSpec(["c", "weight"]))
