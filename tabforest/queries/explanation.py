"""Explain the current model's predictions."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.plans import explanation
from tabforest.queries import inputs

DEPENDENCE_GRIDS = {
    "over_time": range(2),
    "job_satisfaction": range(1, 5),
    "years_at_company": range(11),
    "monthly_income": range(2_000, 20_001, 2_000),
}


def forest_tree_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable snapshot's score with the range and standard deviation across trees."""
    snapshots = inputs.snapshots(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    return explanation.tree_disagreement(snapshots, model, "snapshot_id")


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by absolute contribution for each scorable snapshot."""
    snapshots = inputs.snapshots(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    return explanation.top_feature_contributions(snapshots, model, "snapshot_id")


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score's partial dependence on overtime, satisfaction, tenure and income."""
    records = inputs.employees(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    mean_scores = explanation.partial_dependence(records, model, DEPENDENCE_GRIDS)
    return mean_scores.withColumn("grid_value", mean_scores.grid_value.cast("int"))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the model's error on the staff records after permuting each feature in turn."""
    records = inputs.read_labelled_employees(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    return explanation.permutation_importance(records, model, "record_id")
