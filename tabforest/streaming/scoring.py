"""Streaming jobs for scoring rows and serving prediction requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tabforest.operators.model import FullModel
from tabforest.plans.serving import answer
from tabforest.plans.workforce import LatestScoresTable
from tabforest.sources.tables import AppendOnlyTable
from tabforest.streaming.feeds import append_to_folder, deduplicate_stream, start

RESPONSE_COLUMNS = "request_id long, status string, predictions array<double>"


def score_stream(
    df: DataFrame,
    model: FullModel,
    keys: Sequence[str | Column],
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each input row's ``keys`` and ``prediction`` to a Parquet directory, exactly once.

    The query is stateless, so it can be restarted from the same checkpoint with a different model.
    """
    predictions = model.transform(df).select(*keys, "prediction")
    return append_to_folder(predictions, output_path, checkpoint, interval)


def respond_exactly_once(
    requests: DataFrame,
    responder: Callable[[DataFrame], DataFrame],
    response_table: AppendOnlyTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests, pass each micro-batch to ``responder`` and store the responses.

    Requests can be redelivered at any time, so the state retains every ``request_id``, but nothing
    else. A batch replayed after a failure is written only if it was not already committed.
    """
    deduped = deduplicate_stream(requests.select("request_id", "payload"), "request_id")

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        if not response_table.append(responder(batch_df), batch_no):
            # Spark commits a batch's state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return start(
        requests.sparkSession,
        deduped.writeStream.foreachBatch(write_batch),
        checkpoint,
        interval,
    )


def serve_request_stream(
    requests: DataFrame,
    model: FullModel,
    schema: StructType,
    response_table: AppendOnlyTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Serve a request stream with a fixed model, storing one response per ``request_id``."""
    return respond_exactly_once(
        requests,
        lambda df: answer(df, model, schema),
        response_table,
        checkpoint,
        interval,
    )


def track_latest_scores(
    snapshots: DataFrame,
    table: LatestScoresTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of snapshots into ``table``.

    The table is the only state. It accepts arbitrarily late rows, and merges are idempotent.
    """
    writer = snapshots.writeStream.foreachBatch(
        lambda batch_df, _: table.merge(batch_df)
    )
    return start(snapshots.sparkSession, writer, checkpoint, interval)
