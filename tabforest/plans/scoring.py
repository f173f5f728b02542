"""Batch scoring: apply a saved model to a table and write keyed predictions."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforest.errors import SchemaError
from tabforest.operators.chains import to_scoring_model
from tabforest.operators.counting import RowCounter
from tabforest.operators.model import FullModel
from tabforest.operators.naming import NameMapping
from tabforest.presets import STAFF_SPEC
from tabforest.sources.arrivals import filter_received_between
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.model_store import load_model
from tabforest.sources.row_batches import from_rows
from tabforest.sources.tables import StoredTable
from tabforest.spec import FeatureSpec

log = logging.getLogger(__name__)


def open_model(
    spark: SparkSession,
    location: str,
    encoders_location: str | None = None,
    catalog_spec: FeatureSpec = STAFF_SPEC,
) -> FullModel | PipelineModel:
    """Load a scoring model from a model directory, or the current model from a catalog.

    The directory may also hold any fitted pipeline that ends in a forest, however it was saved, or
    the best model from a learner comparison, which only supports ``transform``.

    A standalone forest is rejected unless ``encoders_location`` points to its training encoders:
    refitting vocabularies on the scoring data would assign different category indices.
    """
    catalog = ModelCatalog(spark, location, catalog_spec)
    if catalog.exists():
        return catalog.current_model()
    model = load_model(spark, location)
    if encoders_location and not isinstance(model, PipelineModel):
        model = PipelineModel([load_model(spark, encoders_location), model])
    return to_scoring_model(spark, model)


def write_predictions(
    scored_df: DataFrame, output: str, keys: Sequence[str]
) -> DataFrame:
    """Overwrite ``output`` with ``keys`` and ``prediction``, and return the written rows."""
    null_counter = RowCounter(
        scored_df.select(*keys, "prediction"), F.isnull("prediction")
    )
    written_df = StoredTable(scored_df.sparkSession, output).replace(null_counter.rows)
    log.info(
        "wrote predictions to %s; %d rows were unscorable", output, null_counter.count()
    )
    return written_df


def score_table(
    spark: SparkSession,
    model_location: str,
    input_path: str,
    output: str,
    keys: Sequence[str],
    schema: StructType,
    name_mapping: NameMapping | None = None,
) -> DataFrame:
    """Score a Parquet table and write one prediction per row.

    The table must contain every column in ``schema`` with a matching type, either by name or by an
    alias in ``name_mapping``. Unscorable rows get a null prediction.
    """
    df = spark.read.parquet(input_path)
    df = name_mapping.rename(df) if name_mapping else df
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    if invalid_cols := [
        field.name
        for field in schema
        if actual_types.get(field.name.lower()) != field.dataType
    ]:
        raise SchemaError(
            f"{input_path} lacks these columns, or has them in other types: {invalid_cols}"
        )
    return write_predictions(
        open_model(spark, model_location).transform(df), output, keys
    )


def score_rows(
    spark: SparkSession, model: FullModel, rows: Sequence[Sequence], schema: StructType
) -> list[float | None]:
    """Score an in-memory batch of positional rows and return the predictions in input order."""
    scored_df = model.transform(from_rows(spark, rows, schema)).select(
        "row_pos", "prediction"
    )
    return [prediction for _, prediction in sorted(scored_df.collect())]


def publish_daily(
    feed_df: DataFrame,
    model: FullModel,
    key: str,
    table: StoredTable,
    day: date | None = None,
) -> None:
    """Write deduplicated predictions by ``received_day``; pass ``day`` to rerun one partition.

    If the feed is partitioned by arrival date, a rerun reads only that day's partition.
    """
    if day is not None:
        feed_df = filter_received_between(feed_df, day, day + timedelta(days=1))
    received_day = F.to_date("received_at").alias("received_day")
    predictions_df = (
        model.transform(feed_df).select(key, "prediction", received_day).distinct()
    )
    table.replace_partitions(
        predictions_df, "received_day", emptied=[day] if day else []
    )


def backfill(
    feed_df: DataFrame, model: FullModel, model_id: int, key: str, table: StoredTable
) -> DataFrame:
    """Overwrite all stored predictions with this model's, one per ``key``, and return them.

    An interrupted job is safe to rerun, and the rerun leaves no predictions from other models.
    """
    predictions_df = model.transform(feed_df).select(key, "prediction").distinct()
    return table.replace(
        predictions_df.withColumn("model_id", F.lit(model_id).cast("long"))
    )


def compare_predictions(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two prediction sets and add ``coverage``: both, gained, lost or neither."""
    coverage_sql = """
        CASE WHEN old_prediction IS NULL THEN IF(new_prediction IS NULL, 'neither', 'gained')
             ELSE IF(new_prediction IS NULL, 'lost', 'both') END"""
    return (
        old_df.select(key, F.expr("prediction AS old_prediction"))
        .join(new_df.select(key, F.expr("prediction AS new_prediction")), key, "full")
        .withColumn("coverage", F.expr(coverage_sql))
    )
