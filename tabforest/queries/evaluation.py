"""Evaluate saved models against the labelled staff records."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.plans import evaluation
from tabforest.queries import inputs
from tabforest.sources.catalog import ModelCatalog


def _score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = inputs.read_labelled_employees(spark, data_dir)
    return evaluation.scored_rows(records, inputs.current_model(spark, data_dir))


def evaluate_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's RMSE and the counts of scored and skipped records."""
    records = inputs.read_labelled_employees(spark, data_dir)
    return evaluation.error_summary(
        inputs.current_model(spark, data_dir).transform(records)
    )


def rmse_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's RMSE and bias by department, role, level and gender."""
    segments = ["department", "job_role", "job_level", "gender"]
    return evaluation.error_by_segment(_score_records(spark, data_dir), segments)


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's RMSE with a 95% confidence interval.

    The interval helps distinguish real changes from noise.
    """
    return evaluation.rmse_interval(_score_records(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing mean score with the observed attrition rate in ten bands."""
    bands = evaluation.calibration_by_band(_score_records(spark, data_dir))
    return bands.withColumnRenamed("positives", "leavers")


def score_gains_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of leavers captured in each top percentage of scores."""
    curve = evaluation.gains_curve(_score_records(spark, data_dir), "record_id")
    return curve.withColumnsRenamed(
        {"positives": "leavers", "positive_share": "leaver_share"}
    )


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, the probability that a leaver scores higher than a retained employee."""
    metrics = evaluation.compute_roc_auc(_score_records(spark, data_dir), "record_id")
    return metrics.withColumnRenamed("positives", "leavers")


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models by RMSE on the records that every model can score."""
    catalog = ModelCatalog(spark, data_dir)
    model_ids = [entry.model_id for entry in catalog.entries]
    models = dict(zip(model_ids, catalog.load(catalog.entries)))
    ranking = evaluation.compare_models(
        inputs.read_labelled_employees(spark, data_dir), models
    )
    return ranking.selectExpr("bigint(model) AS model_id", "* EXCEPT (model)")
