"""Feature specifications and the staff preset."""

import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from tabforest import FeatureSpec, SchemaError
from tabforest.presets import SCORING_SCHEMA, STAFF_SCHEMA, STAFF_SPEC

SPEC = FeatureSpec(
    ["size", "colour"], indexed=["colour"], target="sold", target_codes={"y": 1}
)


def test_staff_features_follow_schema_order_with_indexed_columns_last():
    indices = {name: index for index, name in enumerate(STAFF_SPEC.features)}
    assert len(indices) == 33
    assert [indices[name] for name in ("age", "employee_number", "over_time")] == [
        0,
        6,
        17,
    ]
    assert STAFF_SPEC.features[30:] == ("department", "education_field", "job_role")


def test_scoring_schema_is_training_schema_without_target():
    assert SCORING_SCHEMA.fields == [STAFF_SCHEMA[0], *STAFF_SCHEMA.fields[2:]]


def test_json_round_trip():
    assert FeatureSpec.from_json(STAFF_SPEC.to_json()) == STAFF_SPEC


@pytest.mark.parametrize(
    "roles",
    [
        {"features": []},
        {"features": ["a", "a"]},
        {"features": ["a"], "indexed": ["b"]},
        {"features": ["a"], "indexed": ["a"], "code_books": {"a": {}}},
        {"features": ["a"], "keys": ["a"]},
        {"features": ["a"], "target": "a"},
        {"features": ["a"], "dropped": ["a"]},
    ],
)
def test_rejects_invalid_column_roles(roles):
    with pytest.raises(ValueError):
        FeatureSpec(**roles)


def test_check_is_case_insensitive_and_requires_target_only_for_training():
    schema = StructType().add("SIZE", DoubleType()).add("Colour", StringType())
    SPEC.check(schema)
    with pytest.raises(SchemaError, match="sold"):
        SPEC.check(schema, labelled=True)


def test_check_reports_missing_or_mistyped_column():
    with pytest.raises(SchemaError, match="lacks.*colour"):
        SPEC.check(StructType().add("size", IntegerType()))
    with pytest.raises(SchemaError, match="size must be numeric"):
        SPEC.check(StructType().add("size", StringType()).add("colour", StringType()))
