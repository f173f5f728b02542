"""Data quality and drift queries that indicate when to fix the data or retrain the model."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.functions.codes import encode
from tabforest.plans import monitoring
from tabforest.plans.correlation import compute_correlations
from tabforest.presets import STAFF_SPEC
from tabforest.queries import inputs


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and unmapped values per column that exclude staff records from training."""
    return monitoring.training_readiness(inputs.employees(spark, data_dir), STAFF_SPEC)


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 equal-frequency bins per integer feature of the usable records."""
    integer_cols = [
        name for name in STAFF_SPEC.features if name not in STAFF_SPEC.text_features
    ]
    return monitoring.compute_bin_edges(
        inputs.read_usable_employees(spark, data_dir), integer_cols
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the integer features, code-book features and label of the usable records."""
    encoding_exprs = {
        name: encode(name, code_book)
        for name, code_book in STAFF_SPEC.code_books.items()
    }
    ordinal_cols = [
        name for name in STAFF_SPEC.features if name not in STAFF_SPEC.indexed
    ]
    records = inputs.read_usable_employees(spark, data_dir).withColumns(encoding_exprs)
    return compute_correlations(records.select(*ordinal_cols, "label"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values in the snapshots that the current model cannot encode."""
    encoding = inputs.load_current_encoding(spark, data_dir)
    return monitoring.unseen_categories(inputs.snapshots(spark, data_dir), encoding)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift in the snapshots, using the staff records as the baseline."""
    records = inputs.employees(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    return monitoring.feature_drift(
        records, snapshots, inputs.current_model(spark, data_dir)
    )


def vocabulary_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current model's category indices with those that retraining would assign."""
    encoding = inputs.load_current_encoding(spark, data_dir)
    return monitoring.vocabulary_shift(
        inputs.read_usable_employees(spark, data_dir), encoding
    )
