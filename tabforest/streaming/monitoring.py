"""Streaming metrics, published to a table after every micro-batch.

The state store holds counts and sums per group, so the metrics are exact regardless of batch
boundaries. There is no watermark, because late rows must always be counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabforest.functions.metrics import rmse
from tabforest.operators.model import FullModel
from tabforest.operators.ordering import latest
from tabforest.plans.evaluation import scored_rows
from tabforest.sources.tables import UpsertTable
from tabforest.streaming.feeds import deduplicate_stream, start


class StreamingAggregateTable:
    """A table that materializes ``agg_df``, a streaming aggregation grouped by ``keys``.

    Each micro-batch atomically upserts only the groups it changed, tagged with its batch number.
    Readers therefore never see a partial batch, and replaying a batch is idempotent.
    """

    def __init__(self, agg_df: DataFrame, keys: Sequence[str], path: str) -> None:
        self._figures = agg_df
        self._table = UpsertTable(
            agg_df.sparkSession,
            path,
            combine=lambda df: latest(df, keys, ["batch_no"]),
            schema=f"{agg_df.schema.toDDL()}, batch_no BIGINT",
        )

    def publish(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query."""

        def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
            self._table.merge(
                batch_df.withColumn("batch_no", F.lit(batch_no).cast("long"))
            )

        writer = self._figures.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return start(self._figures.sparkSession, writer, checkpoint, interval)

    def read(self) -> DataFrame:
        """Read the aggregates as of the latest micro-batch."""
        return self._table.read().select(*self._figures.columns)


def aggregate_daily_scores(snapshots: DataFrame, model: FullModel) -> DataFrame:
    """Compute distinct and scored snapshot counts and the mean prediction by day and department."""
    scored_df = model.transform(snapshots.filter("taken_at IS NOT NULL")).selectExpr(
        "snapshot_id", "to_date(taken_at) AS taken_day", "department", "prediction"
    )
    return (
        deduplicate_stream(scored_df, "snapshot_id")
        .groupBy("taken_day", "department")
        .agg(
            F.count("*").alias("snapshots"),
            F.count("prediction").alias("scored_rows"),
            F.avg("prediction").alias("prediction_mean"),
        )
    )


def aggregate_running_error(
    df: DataFrame, model: FullModel, group_by: Sequence[str]
) -> DataFrame:
    """Compute the scored row count, positive label count and RMSE per group of labelled rows."""
    return (
        scored_rows(df, model)
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("scored_rows"),
            F.expr("count_if(label = 1) AS positives"),
            rmse().alias("rmse"),
        )
    )
