"""Attrition risk queries based on the current model's snapshot scores."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.operators.model import FullModel
from tabforest.plans import workforce
from tabforest.queries import inputs
from tabforest.sources.arrivals import list_arrival_months, partition_by_arrival_month
from tabforest.sources.scratch import create_scratch_folder


def _load_snapshots_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FullModel]:
    return inputs.snapshots(spark, data_dir), inputs.current_model(spark, data_dir)


def highest_risk_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 employees by latest score in each department."""
    return workforce.rank_highest_risk(
        *_load_snapshots_and_model(spark, data_dir), top=20
    )


def expected_leavers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up expected departures by role, by department and overall."""
    return workforce.expected_leavers(*_load_snapshots_and_model(spark, data_dir))


def what_if_no_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overtime workers' expected departures with and without overtime, per department."""
    snapshots, model = _load_snapshots_and_model(spark, data_dir)
    totals = workforce.simulate_what_if(
        snapshots, model, "over_time = 'Yes'", {"over_time": "No"}
    )
    return totals.withColumnRenamed("expected_then", "expected_without")


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's score with the employee's previous score, to identify rising risk."""
    return workforce.get_score_history(*_load_snapshots_and_model(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper score quantiles per month and department, to detect drift."""
    return workforce.compute_score_quantiles(
        *_load_snapshots_and_model(spark, data_dir)
    )


def backtest_snapshot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month's scores against the same employees' outcomes in the staff records."""
    snapshots, model = _load_snapshots_and_model(spark, data_dir)
    return workforce.backtest(
        snapshots, inputs.read_labelled_employees(spark, data_dir), model
    )


def latest_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each employee's latest score one arrival month at a time and return the table."""
    snapshots, model = _load_snapshots_and_model(spark, data_dir)
    table = workforce.LatestScoresTable(
        spark, create_scratch_folder(spark, "latest-scores"), model
    )
    snapshots = partition_by_arrival_month(snapshots)
    for month_start in list_arrival_months(snapshots):
        table.merge_month(snapshots, month_start)
    return table.read().select(
        "employee_number", "snapshot_id", "department", "prediction"
    )
