"""Label derivation, kept outside the model so that scoring needs no target column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.functions.codes import encode
from tabforest.functions.sql_text import quoted
from tabforest.functions.validity import is_trainable
from tabforest.spec import CodeBook, FeatureSpec


def with_label(
    df: DataFrame, target_col: str, codes: CodeBook | None = None
) -> DataFrame:
    """Replace ``target_col`` with a ``label`` column, appended last.

    With ``codes`` the target is encoded and unknown values become null. Otherwise it is used as is.
    """
    label = F.col(quoted(target_col)) if codes is None else encode(target_col, codes)
    return (
        df.withColumn("_label", label)
        .drop(target_col)
        .withColumnRenamed("_label", "label")
    )


def validate_and_label(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Validate the training data's schema against ``spec`` and derive its label."""
    spec.check(df.schema, labelled=True)
    return with_label(df, spec.target, spec.target_codes)


def usable_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the training rows that are complete and have a label."""
    labelled_df = validate_and_label(df, spec)
    return labelled_df.filter(is_trainable(labelled_df.schema, spec))
