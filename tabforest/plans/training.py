"""The training job: label, split, fit the encoders and the forest, validate and save."""

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.errors import NoTrainingRowsError
from tabforest.functions.metrics import rmse
from tabforest.functions.validity import is_trainable
from tabforest.operators.encoders import FeatureEncoding, feature_pipeline
from tabforest.operators.forest import ForestModel, ForestRegressor
from tabforest.operators.labels import validate_and_label
from tabforest.operators.model import FullModel
from tabforest.operators.naming import NameMapping
from tabforest.operators.split import (
    TRAIN,
    VALID,
    keyed_split,
    random_split,
    filter_split,
)
from tabforest.operators.tree_outputs import with_predictions
from tabforest.sources.model_store import save_model
from tabforest.sources.tables import create_local_df
from tabforest.spec import FeatureSpec
from tabforest.trees import Forest

log = logging.getLogger(__name__)


class EvaluationMetrics(NamedTuple):
    """Row counts and RMSE of a forest on a train/validation split. RMSE over no rows is ``None``.

    ``scored_rows`` counts the validation rows whose categories all occur in training. On those
    rows, ``rmse`` is the forest's error and ``baseline_rmse`` is the error from predicting the mean
    training label.
    """

    input_rows: int
    train_rows: int
    valid_rows: int
    scored_rows: int = 0
    baseline_rmse: float | None = None
    train_rmse: float | None = None
    rmse: float | None = None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the metrics as a single-row DataFrame."""
        counts_ddl = (
            "input_rows long, train_rows long, valid_rows long, scored_rows long"
        )
        rmse_ddl = "baseline_rmse double, train_rmse double, rmse double"
        return create_local_df(spark, [self], f"{counts_ddl}, {rmse_ddl}")


class TrainingRun(NamedTuple):
    """The saved model, its split input data and its evaluation metrics."""

    model: FullModel
    rows: DataFrame
    assessment: EvaluationMetrics


def label_and_split(
    input_df: DataFrame, spec: FeatureSpec, key: str | None = None
) -> DataFrame:
    """Label a training table and split it by ``key``, or randomly if no key is given.

    Unusable rows remain in the result with a null ``split_name``.
    """
    df = validate_and_label(input_df, spec)
    df = keyed_split(df, key) if key else random_split(df)
    return df.withColumn(
        "split_name", F.when(is_trainable(df.schema, spec), df.split_name)
    )


def fit_encoders(df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit encoders that keep all input columns and emit a null vector for unscorable rows."""
    return feature_pipeline(spec, on_invalid="null", drop_inputs=False).fit(df)


def fit_model(df: DataFrame, spec: FeatureSpec, **settings) -> FullModel:
    """Fit the encoders and the forest on all of ``df``. Every row must be trainable."""
    encoders = fit_encoders(df, spec)
    return FullModel(encoders, ForestRegressor(**settings).fit(encoders.transform(df)))


class Holdout:
    """Fit and evaluate forests on a holdout split, with encoders fitted on the training set.

    The data is scanned once for the encoders, twice per fit and once per evaluation.
    """

    def __init__(self, df: DataFrame, spec: FeatureSpec) -> None:
        train_df = filter_split(df, TRAIN)
        self.encoders = fit_encoders(train_df, spec)
        self._rows = df
        self.points = self.encoders.transform(train_df).select("label", "features")

    def fit(self, **settings) -> Forest | None:
        """Fit a forest with :class:`ForestRegressor` arguments; return ``None`` on empty data."""
        try:
            return ForestRegressor(**settings).fit(self.points).forest
        except NoTrainingRowsError:
            return None

    def model(self, forest: Forest | None) -> FullModel:
        """Combine the forest with the fitted encoders into a full model."""
        if forest is None:
            raise NoTrainingRowsError
        return FullModel(self.encoders, ForestModel(forest))

    def assess(
        self, forest: Forest | None, both_sides: bool = False
    ) -> EvaluationMetrics:
        """Compute row counts and metrics for a single forest. See :meth:`compare`."""
        return self.compare([forest], both_sides)[0]

    def compare(
        self, forests: Sequence[Forest | None], both_sides: bool = False
    ) -> list[EvaluationMetrics]:
        """Compute row counts and metrics for forests returned by :meth:`fit`, in one pass.

        Training rows are scored for ``train_rmse`` only when ``both_sides`` is set.
        """
        prediction_cols = [f"prediction_{i}" for i in range(len(forests))]
        if all(forests):
            encoding = FeatureEncoding(self.encoders)
            split_name = F.col("split_name")
            should_score = split_name.isNotNull() if both_sides else split_name == VALID
            forests_by_col = dict(zip(prediction_cols, forests))
            scored_df = with_predictions(
                encoding.apply(self._rows), forests_by_col, encoding.slots, should_score
            )
        else:
            scored_df = self._rows.withColumns(
                dict.fromkeys(prediction_cols, F.expr("double(NULL)"))
            )
        scored_label = F.expr(f"IF({prediction_cols[0]} IS NOT NULL, label, NULL)")
        stats_df = scored_df.groupBy("split_name").agg(
            F.count("*").alias("rows"),
            F.avg("label").alias("mean"),
            F.count(scored_label).alias("scored_rows"),
            F.avg(scored_label).alias("scored_mean"),
            F.var_pop(scored_label).alias("scored_variance"),
            F.array(*map(rmse, prediction_cols)).alias("errors"),
        )
        stats_by_split = {row.split_name: row for row in stats_df.collect()}
        train_stats = stats_by_split.get(TRAIN)
        valid_stats = stats_by_split.get(VALID)

        shared_metrics = EvaluationMetrics(
            input_rows=sum(row.rows for row in stats_by_split.values()),
            train_rows=train_stats.rows if train_stats else 0,
            valid_rows=valid_stats.rows if valid_stats else 0,
        )
        if valid_stats and valid_stats.scored_rows:
            baseline_rmse = math.sqrt(
                valid_stats.scored_variance
                + (valid_stats.scored_mean - train_stats.mean) ** 2
            )
            shared_metrics = shared_metrics._replace(
                scored_rows=valid_stats.scored_rows, baseline_rmse=baseline_rmse
            )
        return [
            shared_metrics._replace(
                train_rmse=train_stats.errors[i] if train_stats else None,
                rmse=valid_stats.errors[i] if valid_stats else None,
            )
            for i in range(len(forests))
        ]


def train(
    df: DataFrame,
    spec: FeatureSpec,
    model_dir: str,
    split_key: str | None = None,
    names: NameMapping | None = None,
    **settings,
) -> TrainingRun:
    """Fit and evaluate a model on an 80/20 train/validation split of a labelled table, and save it.

    The new model replaces any existing one in ``model_dir``. If no model can be fitted, this raises
    and the existing model stays active. Pass ``names`` to accept column aliases in the input.
    """
    split_df = label_and_split(names.rename(df) if names else df, spec, split_key)
    holdout = Holdout(split_df, spec)
    model = holdout.model(holdout.fit(**settings))
    metrics = holdout.assess(model.forest)
    unusable_count = metrics.input_rows - metrics.train_rows - metrics.valid_rows
    log.info("set aside %d unusable rows of %d", unusable_count, metrics.input_rows)
    log.info(
        "validation RMSE %s over %d rows, against %s for the mean training label",
        metrics.rmse,
        metrics.scored_rows,
        metrics.baseline_rmse,
    )
    version = save_model(df.sparkSession, model, model_dir)
    log.info("saved the model to %s as version %s", model_dir, version)
    return TrainingRun(model, split_df, metrics)
