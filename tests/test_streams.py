"""Check that streaming results match a full batch run across incremental loads and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tabforest import answer, load_model, read_csv, save_model
from tabforest.operators.labels import validate_and_label
from tabforest.operators.vocabulary import category_counts
from tabforest.plans.workforce import LatestScoresTable
from tabforest.presets import (
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SCORING_SCHEMA,
    SNAPSHOT_SCHEMA,
    STAFF_SCHEMA,
    STAFF_SPEC,
)
from tabforest.queries import streams_sql
from tabforest.sources.tables import AppendOnlyTable
from tabforest.streaming import monitoring, scoring, training
from tabforest.streaming.feeds import (
    append_to_folder,
    read_csv_stream,
    read_parquet_stream,
)
from tests import by_hand, made_up
from tests.duck import assert_matches_sql, assert_same_rows

SCHEMAS = {
    "employees": RECORD_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "staff_snapshots": SNAPSHOT_SCHEMA,
}


class SimulatedFeed:
    """File source that delivers a synthetic table in batches, with duplicates across batches."""

    def __init__(self, spark, tables, name, base_dir):
        self._name = name
        self._rows = tables[name]
        self._landing = base_dir / "landing"
        self._landing.mkdir()
        self.stream = read_parquet_stream(spark, str(self._landing), SCHEMAS[name])
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")

    def waves(self, count=2):
        for i in range(count):
            made_up.write_file(
                self._name, self._rows[i::count], self._landing / f"{i}.parquet"
            )
            yield i

    def whole(self):
        return self.stream.sparkSession.read.parquet(str(self._landing))


@pytest.fixture
def feed_of(spark, odd_tables, tmp_path):
    return lambda table_name: SimulatedFeed(spark, odd_tables, table_name, tmp_path)


def test_scores_are_appended_exactly_once(spark, feed_of, model, odd_dir):
    feed = feed_of("staff_snapshots")
    keys = ["snapshot_id", "employee_number"]
    for _ in feed.waves():
        for _ in range(2):
            query = scoring.score_stream(
                feed.stream, model, keys, feed.output, feed.checkpoint
            )
            query.awaitTermination()
    assert_matches_sql(
        spark.read.parquet(feed.output), streams_sql.STREAM_SCORE_SNAPSHOTS, odd_dir
    )


def test_requests_are_served_exactly_once_across_failures(
    spark, feed_of, model, odd_dir, crashing
):
    class FailAfterAppendTable(AppendOnlyTable):
        def append(self, df, batch_no=None):
            super().append(df, batch_no)
            raise InterruptedError

    feed = feed_of("score_requests")

    def run_stream(sink_cls=AppendOnlyTable):
        sink = sink_cls(spark, feed.output)
        query = scoring.serve_request_stream(
            feed.stream, model, SCORING_SCHEMA, sink, feed.checkpoint
        )
        query.awaitTermination()

    for _ in feed.waves():
        with crashing():
            run_stream()
        with pytest.raises(StreamingQueryException):
            run_stream(FailAfterAppendTable)
        run_stream()
    responses_df = AppendOnlyTable(spark, feed.output).read()
    assert_matches_sql(responses_df, streams_sql.STREAM_ANSWER_REQUESTS, odd_dir)


def test_latest_scores_handle_late_data_and_restarts(
    spark, feed_of, model, odd_dir, crashing
):
    feed = feed_of("staff_snapshots")
    table = LatestScoresTable(spark, feed.output, model)
    for _ in feed.waves():
        with crashing():
            scoring.track_latest_scores(
                feed.stream, table, feed.checkpoint
            ).awaitTermination()
        scoring.track_latest_scores(
            feed.stream, table, feed.checkpoint
        ).awaitTermination()
    actual = table.read().select(
        "employee_number", "snapshot_id", "prediction", "peak_prediction"
    )
    assert_matches_sql(actual, streams_sql.STREAM_LATEST_SCORE, odd_dir)


def published(feed, aggregates_df, keys, crashing):
    for batch_no in feed.waves():
        table = monitoring.StreamingAggregateTable(aggregates_df, keys, feed.output)
        if batch_no:
            with crashing():
                table.publish(feed.checkpoint).awaitTermination()
        table.publish(feed.checkpoint).awaitTermination()
        assert not table.read().isEmpty()
    return table.read()


def test_daily_aggregates_include_late_data_and_ignore_duplicates(
    feed_of, model, odd_dir, crashing
):
    feed = feed_of("staff_snapshots")
    aggregates_df = monitoring.aggregate_daily_scores(feed.stream, model)
    actual = published(feed, aggregates_df, ["taken_day", "department"], crashing)
    assert_matches_sql(actual, streams_sql.STREAM_DAILY_SCORES, odd_dir)


def test_running_error_is_cumulative(feed_of, model, odd_dir, crashing):
    feed = feed_of("employees")
    errors_df = monitoring.aggregate_running_error(
        validate_and_label(feed.stream, STAFF_SPEC), model, ["department"]
    )
    aggregates_df = errors_df.withColumnRenamed("positives", "leavers")
    actual = published(feed, aggregates_df, ["department"], crashing)
    assert_matches_sql(actual, streams_sql.STREAM_RUNNING_RMSE, odd_dir)


def test_category_counts_accumulate_across_runs(feed_of, crashing):
    feed = feed_of("employees")
    counts_df = category_counts(feed.stream, STAFF_SPEC.indexed)
    actual = published(feed, counts_df, ["col_name", "category"], crashing)
    assert_same_rows(
        actual.collect(), category_counts(feed.whole(), STAFF_SPEC.indexed).collect()
    )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for i in range(2):
        (landing_dir / f"{i}.csv").write_text(f"age,attrition\n{i},Yes\n{i},Yes\nbad\n")
        stream_df = read_csv_stream(spark, str(landing_dir), STAFF_SCHEMA)
        append_to_folder(
            stream_df, output_dir, str(tmp_path / "checkpoint")
        ).awaitTermination()
    expected = read_csv(spark, str(landing_dir), STAFF_SCHEMA).collect()
    assert len(expected) == 6
    assert_same_rows(spark.read.parquet(output_dir).collect(), expected)


def test_retraining_uses_every_ingested_row_exactly_once(
    spark, feed_of, odd_tables, tmp_path, crashing
):
    feed = feed_of("employees")
    model_dir = str(tmp_path / "model")
    history = AppendOnlyTable(spark, feed.output)
    args = (
        feed.stream,
        STAFF_SPEC,
        "employee_number",
        history,
        model_dir,
        feed.checkpoint,
    )
    for _ in feed.waves():
        with crashing():
            training.retrain_on_arrival(*args).awaitTermination()
        training.retrain_on_arrival(*args).awaitTermination()
    records = odd_tables["employees"]
    assert history.read().count() == len(records)
    train_rows = by_hand.filter_by_bucket_range(by_hand.usable(records), 0, 8_000)
    assert load_model(spark, model_dir).codes == by_hand.fit_codes(train_rows)


def test_responder_uses_latest_saved_model(spark, odd_tables, model, tmp_path):
    df = made_up.create_df(spark, "score_requests", odd_tables["score_requests"][:5])
    responder = training.LatestModelResponder(spark, str(tmp_path), SCORING_SCHEMA)
    assert {row[1:] for row in responder(df).collect()} == {("error", None, None)}
    for _ in range(2):
        version = save_model(spark, model, str(tmp_path))
        expected = answer(df, model, SCORING_SCHEMA).collect()
        assert_same_rows(
            responder(df).collect(), [(*row, version.number) for row in expected]
        )
