"""Validate a raw table and convert it to feature vectors."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame

from tabforest.functions.validity import is_complete, is_trainable
from tabforest.operators.counting import RowCounter
from tabforest.operators.encoders import feature_pipeline
from tabforest.operators.labels import validate_and_label
from tabforest.spec import FeatureSpec

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The valid rows, the rejected rows and the rejected row count."""

    kept: DataFrame
    set_aside: DataFrame
    set_aside_rows: int


class FeaturizationResult(NamedTuple):
    """The feature vectors, the fitted encoders and the input validation result."""

    vectors: DataFrame
    encoders: PipelineModel
    screened: ValidationResult


def validate_rows(
    df: DataFrame, condition: Column, reason: str, rejected_count: int | None = None
) -> ValidationResult:
    """Reject the rows that fail ``condition``, and log their count with the ``reason``.

    Pass ``rejected_count`` if it is already known to avoid recounting.
    """
    rejected_df = df.filter(~condition)
    rejected_count = rejected_df.count() if rejected_count is None else rejected_count
    log.info("set aside %d %s rows", rejected_count, reason)
    return ValidationResult(df.filter(condition), rejected_df, rejected_count)


def featurize(
    df: DataFrame,
    spec: FeatureSpec,
    key_cols: Sequence[str] | None = None,
    encoders: PipelineModel | None = None,
) -> FeaturizationResult:
    """Build ``features`` vectors, along with ``key_cols`` and ``label`` if the target is present.

    Incomplete rows are rejected, as are rows of a labelled table with a missing label. Unless
    fitted ``encoders`` are provided, vocabularies are fitted on the valid rows, so the vectors are
    only compatible with a forest trained on them.
    """
    output_cols = list(spec.keys if key_cols is None else key_cols)
    if spec.target and spec.target.lower() in map(str.lower, df.columns):
        df = validate_and_label(df, spec)
        condition = is_trainable(df.schema, spec)
        reason = "unusable"
        output_cols.append("label")
    else:
        spec.check(df.schema)
        condition = is_complete(df.schema, spec)
        reason = "incomplete"

    rejected_count = None
    if encoders is None:
        counter = RowCounter(df, ~condition)
        encoders = feature_pipeline(spec).fit(counter.rows.filter(condition))
        # Fitting the vocabularies already scanned every row, so reuse the count from that pass.
        rejected_count = counter.count() if spec.indexed else None
    validation = validate_rows(df, condition, reason, rejected_count)
    vectors_df = encoders.transform(validation.kept).select(*output_cols, "features")
    return FeaturizationResult(vectors_df, encoders, validation)
