"""Employee-level reports on the staff snapshot feed.

Each snapshot has a ``snapshot_id``, shared by duplicate deliveries, and a ``taken_at`` timestamp.
The feed may be heavily skewed on ``employee_number``, so no job here processes an employee's full
history in one task. Rows are scored first, then projected to the few columns needed in the shuffle.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforest.functions.metrics import rmse
from tabforest.functions.times import month_of
from tabforest.operators.model import FullModel
from tabforest.operators.ordering import latest, with_previous
from tabforest.sources.arrivals import filter_received_between
from tabforest.sources.tables import UpsertTable

EMPLOYEE_KEY = "employee_number"
RECENCY_ORDER = ("taken_at", "snapshot_id")


def score_dated_snapshots(
    snapshots: DataFrame, model: FullModel, *columns: str
) -> DataFrame:
    """Score snapshots, dropping those with a null ``taken_at`` or ``prediction``.

    Returns the employee key, the recency ordering columns, ``prediction`` and ``columns``.
    """
    scored = model.transform(snapshots.filter("taken_at IS NOT NULL"))
    return scored.filter("prediction IS NOT NULL").select(
        EMPLOYEE_KEY, *RECENCY_ORDER, "prediction", *columns
    )


def get_current_scores(
    snapshots: DataFrame, model: FullModel, *columns: str
) -> DataFrame:
    """Return the latest row per employee from :func:`score_dated_snapshots`."""
    return latest(
        score_dated_snapshots(snapshots, model, *columns), [EMPLOYEE_KEY], RECENCY_ORDER
    )


def rank_highest_risk(
    snapshots: DataFrame, model: FullModel, top: int = 20
) -> DataFrame:
    """Return the ``top`` employees by current score in each department.

    Spark applies the limit within each task first, which avoids a full sort of large departments.
    """
    risk_window = Window.partitionBy("department").orderBy(
        F.desc("prediction"), EMPLOYEE_KEY
    )
    return (
        get_current_scores(snapshots, model, "department")
        .withColumn("risk_rank", F.row_number().over(risk_window))
        .filter(f"risk_rank <= {top:d}")
        .select("department", "risk_rank", EMPLOYEE_KEY, "snapshot_id", "prediction")
    )


def expected_leavers(snapshots: DataFrame, model: FullModel) -> DataFrame:
    """Sum current scores by department and role, by department, and overall."""
    return (
        get_current_scores(snapshots, model, "department", "job_role")
        .rollup("department", "job_role")
        .agg(
            F.expr("decode(grouping_id(), 0, 'role', 1, 'department', 'all') AS grain"),
            F.count("*").alias("persons"),
            F.sum("prediction").alias("expected_leavers"),
            F.avg("prediction").alias("prediction_mean"),
        )
        .select(
            "grain",
            "department",
            "job_role",
            "persons",
            "expected_leavers",
            "prediction_mean",
        )
    )


def simulate_what_if(
    snapshots: DataFrame,
    model: FullModel,
    predicate: str,
    overrides: Mapping[str, object],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Simulate the effect of overriding feature values on current scores, per department.

    ``predicate`` is a SQL condition that selects employees by their latest snapshot, and
    ``overrides`` maps column names to new values. ``persons_lower`` counts scores that decrease by
    more than ``tolerance``.
    """
    baseline = model.transform(snapshots.filter("taken_at IS NOT NULL"))
    baseline = baseline.filter("prediction IS NOT NULL").withColumn(
        "actual", F.expr(f"struct(department, prediction, ({predicate}) AS affected)")
    )
    scenario = baseline.withColumns(
        {
            name: F.when(F.col("actual.affected"), F.lit(value))
            for name, value in overrides.items()
        }
    )
    rescored = model.transform(scenario).select(
        EMPLOYEE_KEY, *RECENCY_ORDER, "actual", "prediction"
    )
    return (
        latest(rescored, [EMPLOYEE_KEY], RECENCY_ORDER)
        .filter("actual.affected")
        .groupBy("actual.department")
        .agg(
            F.count("*").alias("persons"),
            F.sum("actual.prediction").alias("expected_now"),
            F.sum("prediction").alias("expected_then"),
            F.count_if(F.expr("actual.prediction - prediction") > tolerance).alias(
                "persons_lower"
            ),
        )
    )


def get_score_history(snapshots: DataFrame, model: FullModel) -> DataFrame:
    """Return each dated snapshot's score along with the employee's previous score."""
    scores = score_dated_snapshots(snapshots, model).distinct()
    return with_previous(
        scores, EMPLOYEE_KEY, RECENCY_ORDER, ["snapshot_id", "prediction"]
    ).select(
        "snapshot_id",
        EMPLOYEE_KEY,
        "prediction",
        "previous_snapshot_id",
        "previous_prediction",
    )


def compute_score_quantiles(
    snapshots: DataFrame, model: FullModel, accuracy: int = 2_000
) -> DataFrame:
    """Compute the median, 90th and 99th percentile scores per month and department.

    Percentiles are approximated from mergeable sketches, with a rank error of at most
    ``1 / accuracy``.
    """
    quantiles = F.expr(
        f"percentile_approx(prediction, array(0.5, 0.9, 0.99), {accuracy:d}) AS q"
    )
    month_start = month_of("taken_at").alias("month_start")
    return (
        score_dated_snapshots(snapshots, model, "department")
        .select("snapshot_id", month_start, "department", "prediction")
        .distinct()
        .groupBy("month_start", "department")
        .agg(F.count("*").alias("scored_rows"), quantiles)
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def backtest(snapshots: DataFrame, records: DataFrame, model: FullModel) -> DataFrame:
    """Evaluate each employee's latest score in each month against their recorded outcome.

    The outcome is the ``label`` of the employee's latest labelled row in ``records``. Both sides
    are aggregated before the join, so it is one-to-one within each month.
    """
    outcomes = (
        records.filter("label IS NOT NULL")
        .groupBy(EMPLOYEE_KEY)
        .agg(F.max_by("label", "record_id").alias("label"))
    )
    scores = score_dated_snapshots(snapshots, model).withColumn(
        "month_start", month_of("taken_at")
    )
    return (
        latest(scores, [EMPLOYEE_KEY, "month_start"], RECENCY_ORDER)
        .join(outcomes, EMPLOYEE_KEY)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("persons"),
            F.avg("label").alias("label_mean"),
            F.avg("prediction").alias("prediction_mean"),
            rmse().alias("rmse"),
        )
    )


class LatestScoresTable:
    """A persisted table with one row per employee, holding their latest and peak scores.

    Merges take maxima, so they are idempotent and unaffected by load order or duplicate deliveries.
    """

    _COLUMNS = (
        "employee_number long, taken_at timestamp_ntz, snapshot_id long, "
        "prediction double, department string, peak_prediction double"
    )

    def __init__(self, spark: SparkSession, path: str, model: FullModel) -> None:
        self._table = UpsertTable(spark, path, self._combine, self._COLUMNS)
        self._model = model

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._table.read()

    def merge(self, snapshots: DataFrame) -> None:
        """Score a batch of snapshots and upsert the results by employee."""
        scores = score_dated_snapshots(snapshots, self._model, "department")
        self._table.merge(scores.withColumn("peak_prediction", scores.prediction))

    def merge_month(self, snapshots: DataFrame, month_start: date) -> None:
        """Merge the snapshots that were received in one calendar month."""
        next_month = (month_start + timedelta(days=31)).replace(day=1)
        self.merge(filter_received_between(snapshots, month_start, next_month))

    @staticmethod
    def _combine(scores: DataFrame) -> DataFrame:
        merged = latest(
            scores,
            [EMPLOYEE_KEY],
            RECENCY_ORDER,
            F.max("peak_prediction").alias("peak"),
        )
        return merged.withColumn("peak_prediction", merged.peak).drop("peak")
