"""Streaming queries that process all available input and return the contents of their sinks."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.functions.draws import uniform_sql
from tabforest.functions.times import within
from tabforest.functions.validity import is_trainable
from tabforest.operators.labels import validate_and_label, usable_rows
from tabforest.operators.vocabulary import category_counts, index_categories
from tabforest.plans.workforce import LatestScoresTable
from tabforest.presets import (
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SCORING_SCHEMA,
    SNAPSHOT_SCHEMA,
    STAFF_SCHEMA,
    STAFF_SPEC,
)
from tabforest.queries import inputs
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.line_archive import restore_exports
from tabforest.sources.scratch import create_scratch_folder
from tabforest.sources.tables import AppendOnlyTable, table_path
from tabforest.streaming import monitoring, scoring, training
from tabforest.streaming.feeds import (
    append_to_folder,
    read_csv_stream,
    read_parquet_stream,
)


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "staff_snapshots"), SNAPSHOT_SCHEMA
    )


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "employees"), RECORD_SCHEMA)


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/checkpoint"


def _split_into_batches(df: DataFrame, key: str, count: int = 2) -> Iterator[DataFrame]:
    """Split ``df`` into ``count`` batches, keeping rows with the same ``key`` together."""
    for batch_index in range(count):
        yield df.filter(f"floor({uniform_sql(key)} * {count}) = {batch_index}")


def _materialize_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    output, checkpoint = _create_stream_paths(aggregates.sparkSession)
    table = monitoring.StreamingAggregateTable(aggregates, keys, output)
    table.publish(checkpoint).awaitTermination()
    return table.read()


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the snapshot stream with the current model."""
    output, checkpoint = _create_stream_paths(spark)
    snapshot_stream = _read_snapshot_stream(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    keys = ["snapshot_id", "employee_number"]
    scoring.score_stream(
        snapshot_stream, model, keys, output, checkpoint
    ).awaitTermination()
    schema = "snapshot_id long, employee_number long, prediction double"
    return spark.read.schema(schema).parquet(output)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the snapshot stream, restarting it to swap in the current model at its save time."""
    catalog = ModelCatalog(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    previous, current = entries = [catalog.newest(skip=1), catalog.newest()]
    periods = {previous: (None, current.saved_at), current: (current.saved_at, None)}
    landing_dir = create_scratch_folder(spark, "landing")
    output, checkpoint = _create_stream_paths(spark)
    for entry, model in zip(entries, catalog.load(entries)):
        snapshots.filter(within("received_at", *periods[entry])).write.parquet(
            landing_dir, "append"
        )
        snapshot_stream = read_parquet_stream(spark, landing_dir, SNAPSHOT_SCHEMA)
        keys = ["snapshot_id", F.lit(entry.model_id).cast("long").alias("model_id")]
        scoring.score_stream(
            snapshot_stream, model, keys, output, checkpoint
        ).awaitTermination()
    return spark.read.schema(
        "snapshot_id long, model_id long, prediction double"
    ).parquet(output)


def stream_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream with the current model, writing one response per request."""
    output, checkpoint = _create_stream_paths(spark)
    requests = read_parquet_stream(
        spark, table_path(data_dir, "score_requests"), REQUEST_SCHEMA
    )
    model = inputs.current_model(spark, data_dir)
    responses = AppendOnlyTable(spark, output, scoring.RESPONSE_COLUMNS)
    scoring.serve_request_stream(
        requests, model, SCORING_SCHEMA, responses, checkpoint
    ).awaitTermination()
    return responses.read()


def stream_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each employee's latest and peak score from the snapshot stream."""
    output, checkpoint = _create_stream_paths(spark)
    table = LatestScoresTable(spark, output, inputs.current_model(spark, data_dir))
    scoring.track_latest_scores(
        _read_snapshot_stream(spark, data_dir), table, checkpoint
    ).awaitTermination()
    return table.read().select(
        "employee_number", "snapshot_id", "prediction", "peak_prediction"
    )


def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the snapshot stream's scoring coverage and mean score per day and department."""
    model = inputs.current_model(spark, data_dir)
    aggregates = monitoring.aggregate_daily_scores(
        _read_snapshot_stream(spark, data_dir), model
    )
    return _materialize_aggregates(aggregates, "taken_day", "department")


def stream_running_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current model's running RMSE per department as labelled records arrive."""
    records = validate_and_label(_read_record_stream(spark, data_dir), STAFF_SPEC)
    model = inputs.current_model(spark, data_dir)
    metrics = monitoring.aggregate_running_error(records, model, ["department"])
    return _materialize_aggregates(
        metrics.withColumnRenamed("positives", "leavers"), "department"
    )


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies from running category counts over the stream of usable records."""
    records = usable_rows(_read_record_stream(spark, data_dir), STAFF_SPEC)
    counts = category_counts(records, STAFF_SPEC.indexed)
    return index_categories(_materialize_aggregates(counts, "col_name", "category"))


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports into the training table in two batches and return counts per file."""
    landing_dir = create_scratch_folder(spark, "landing")
    output, checkpoint = _create_stream_paths(spark)
    records = validate_and_label(
        read_csv_stream(spark, landing_dir, STAFF_SCHEMA), STAFF_SPEC
    )
    for batch in _split_into_batches(
        inputs.read_archived_lines(spark, data_dir), "file_name"
    ):
        restore_exports(batch, landing_dir)
        append_to_folder(records, output, checkpoint).awaitTermination()
    return (
        spark.read.schema(records.schema)
        .parquet(output)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count("label").alias("labelled_rows"),
            F.expr("count_if(label = 1) AS leavers"),
            F.count_if(is_trainable(records.schema, STAFF_SPEC)).alias("usable_rows"),
        )
    )


def stream_retrain_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request once from a running stream while another stream retrains the model.

    Records and requests arrive in alternating batches, so ``model_version`` shows the model swap.
    """
    model_dir = create_scratch_folder(spark, "model")
    record_dir = create_scratch_folder(spark, "records")
    request_dir = create_scratch_folder(spark, "requests")
    history_dir, training_checkpoint = _create_stream_paths(spark)
    response_dir, serving_checkpoint = _create_stream_paths(spark)
    history = AppendOnlyTable(spark, history_dir, RECORD_SCHEMA)
    responses = AppendOnlyTable(
        spark, response_dir, f"{scoring.RESPONSE_COLUMNS}, model_version long"
    )

    serving_query = scoring.respond_exactly_once(
        read_parquet_stream(spark, request_dir, REQUEST_SCHEMA),
        training.LatestModelResponder(spark, model_dir, SCORING_SCHEMA),
        responses,
        serving_checkpoint,
        interval="200 milliseconds",
    )
    try:
        record_batches = _split_into_batches(
            inputs.employees(spark, data_dir), "record_id"
        )
        request_batches = _split_into_batches(
            inputs.requests(spark, data_dir), "request_id"
        )
        for records, requests in zip(record_batches, request_batches):
            records.write.parquet(record_dir, "append")
            training.retrain_on_arrival(
                read_parquet_stream(
                    spark, record_dir, RECORD_SCHEMA, in_portions=False
                ),
                STAFF_SPEC,
                "employee_number",
                history,
                model_dir,
                training_checkpoint,
            ).awaitTermination()
            requests.write.parquet(request_dir, "append")
            serving_query.processAllAvailable()
    finally:
        serving_query.stop()
    return responses.read()
