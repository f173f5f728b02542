"""Retraining on a stream of labelled rows, and serving the latest model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabforest.errors import NoTrainingRowsError
from tabforest.operators.chains import to_scoring_model
from tabforest.plans.serving import answer
from tabforest.plans.training import train
from tabforest.sources.model_store import load_model
from tabforest.sources.scratch import short_lived_scratch
from tabforest.sources.tables import AppendOnlyTable
from tabforest.sources.versions import VersionedFolder
from tabforest.spec import FeatureSpec
from tabforest.streaming.feeds import start

log = logging.getLogger(__name__)


def retrain_on_arrival(
    records: DataFrame,
    spec: FeatureSpec,
    split_key: str,
    history: AppendOnlyTable,
    model_dir: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to ``history``, retrain on all rows and replace the saved model.

    ``interval`` is the time between training runs. The data is split by key, so each row stays in
    the same split as the history grows.
    """

    def retrain(batch_df: DataFrame, batch_no: int) -> None:
        history.append(batch_df, batch_no)
        try:
            with short_lived_scratch():
                train(history.read(), spec, model_dir, split_key)
        except NoTrainingRowsError:
            log.warning("no usable training row has arrived yet, so there is no model")

    writer = records.writeStream.foreachBatch(retrain)
    return start(records.sparkSession, writer, checkpoint, interval)


class LatestModelResponder:
    """Serves the latest saved model for :func:`tabforest.streaming.scoring.respond_exactly_once`.

    It checks for a new version before each batch and reloads only if there is one. Responses
    include ``model_version``. Until a model exists, that is null and no request can be scored.
    """

    def __init__(self, spark: SparkSession, model_dir: str, schema: StructType) -> None:
        self._folder = VersionedFolder(spark, model_dir)
        self._schema = schema
        self._version = None
        self._model = None

    def __call__(self, requests: DataFrame) -> DataFrame:
        latest = self._folder.current()
        if latest != self._version:
            spark = self._folder.spark
            self._model = to_scoring_model(
                spark, load_model(spark, self._folder.path, latest)
            )
            self._version = latest
            log.info("now answering with model version %s", latest)
        version_col = F.lit(latest.number if latest else None).cast("long")
        return answer(requests, self._model, self._schema).withColumn(
            "model_version", version_col
        )
