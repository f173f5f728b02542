"""Table overwrites, appends and upserts, and the batch jobs that rely on them for safe reruns."""

import logging
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tabforest import SchemaError
from tabforest.operators.ordering import latest
from tabforest.plans import scoring
from tabforest.plans.workforce import LatestScoresTable
from tabforest.presets import SCORING_SCHEMA
from tabforest.sources import storage, tables
from tabforest.sources.arrivals import list_arrival_months
from tabforest.sources.scratch import create_scratch_folder, short_lived_scratch
from tabforest.sources.storage import OwnedPath, exists
from tabforest.sources.tables import (
    AppendOnlyTable,
    StoredTable,
    UpsertTable,
    read_table,
)
from tests.duck import assert_same_rows


def ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.fixture(scope="module")
def feed(spark, odd_dir):
    return read_table(spark, odd_dir, "staff_snapshots")


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path, crashing):
    table = StoredTable(spark, str(tmp_path), "id long")
    assert (table.exists(), ids(table)) == (False, [])
    table.replace(spark.range(2))
    with crashing():
        table.replace(spark.range(9))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert ids(StoredTable(spark, str(tmp_path))) == [10, 11]


def test_overwrite_exposes_only_new_rows_and_deletes_only_current_run_files(
    spark, tmp_path, monkeypatch
):
    StoredTable(spark, str(tmp_path)).replace(spark.range(100, 101))
    monkeypatch.setattr(tables, "_written", {})  # Simulate a new process.
    for size in (5, 3):
        StoredTable(spark, str(tmp_path)).replace(spark.range(size))
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == [0, 1, 2]
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert pq.read_table(tmp_path / "_replaced")["id"].to_pylist() == [100]


def test_directory_with_unmanaged_files_is_rejected_and_unchanged(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        StoredTable(spark, str(tmp_path)).replace(spark.range(1))
    with pytest.raises(FileExistsError):
        OwnedPath(spark, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_append_does_not_list_existing_batches(spark, tmp_path, monkeypatch):
    table = AppendOnlyTable(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(storage, "names_in")
        patch.delattr(storage, "matching")
        for batch_no in (0, 1, 1, None):
            table.append(spark.range(1), batch_no)
    assert ids(table) == [0, 0, 0]


def test_append_is_idempotent_per_batch_number(spark, tmp_path, crashing):
    table = AppendOnlyTable(spark, str(tmp_path))
    with crashing():
        table.append(spark.range(5), batch_no=0)
    was_appended = [table.append(spark.range(i, i + 1), batch_no=i) for i in (0, 1, 1)]
    assert (was_appended, ids(table)) == ([True, True, False], [0, 1])


def test_large_table_is_compacted_only_after_many_or_large_upserts(
    spark, tmp_path, monkeypatch, crashing
):
    monkeypatch.setattr(UpsertTable, "small_bytes", 0)
    monkeypatch.setattr(UpsertTable, "max_waiting_loads", 2)
    table = UpsertTable(spark, str(tmp_path), lambda df: latest(df, ["id"], ["time"]))
    small = [(0, 5), (3, 9), (19_998, 20_004), (0, 1), (1, 2), (2, 3)]
    expected, base_versions = {}, []
    for time, id_range in enumerate(
        [(0, 20_000), *small, (100, 30_000), (7, 8), (8, 9), (9, 10)]
    ):
        updates_df = spark.range(*id_range).selectExpr("id", f"{time} AS time")
        with crashing():
            table.merge(updates_df)
        table.merge(updates_df)
        expected |= dict.fromkeys(range(*id_range), time)
        assert dict(table.read().collect()) == expected
        base_versions.append(table.folder.current().number)
    assert base_versions == [1, 1, 1, 4, 4, 4, 7, 7, 9, 9, 9]


def test_daily_rerun_overwrites_only_its_partition(
    spark, tmp_path, feed, model, crashing
):
    table = StoredTable(spark, str(tmp_path))
    day = date(2025, 2, 1)
    scoring.publish_daily(feed, model, "snapshot_id", table)
    before = table.read()
    expected = before.filter(
        (before.received_day != day) | (before.snapshot_id < 100)
    ).collect()
    with crashing():
        scoring.publish_daily(feed, model, "snapshot_id", table, day)
    scoring.publish_daily(
        feed.filter("snapshot_id < 100"), model, "snapshot_id", table, day
    )

    assert_same_rows(spark.read.parquet(str(tmp_path)).collect(), expected)
    changed_files = set(before.inputFiles()) ^ set(table.read().inputFiles())
    assert changed_files and all(
        f"/received_day={day}/" in path for path in changed_files
    )

    scoring.publish_daily(feed.limit(0), model, "snapshot_id", table, day)
    assert_same_rows(
        table.read().collect(), [row for row in expected if row.received_day != day]
    )


def test_write_predictions_overwrites_output_and_logs_unscorable_rows(
    spark, tmp_path, feed, model, caplog
):
    scoring.write_predictions(model.transform(feed), str(tmp_path), ["snapshot_id"])
    with caplog.at_level(logging.INFO, "tabforest"):
        scoring.write_predictions(model.transform(feed), str(tmp_path), ["snapshot_id"])
    predictions = [
        row.prediction for row in spark.read.parquet(str(tmp_path)).collect()
    ]
    assert len(predictions) == feed.count()
    assert f"{predictions.count(None)} rows were unscorable" in caplog.text


def test_scoring_job_rejects_schema_mismatch(spark, tmp_path, feed, odd_dir):
    source = str(tmp_path / "input")
    output = tmp_path / "output"
    feed.drop("over18").withColumn("age", feed.age.cast("string")).write.parquet(source)
    with pytest.raises(SchemaError, match="'age', 'over18'"):
        scoring.score_table(
            spark, odd_dir, source, str(output), ["snapshot_id"], SCORING_SCHEMA
        )
    assert not output.exists()


def test_backfill_replaces_all_scores_from_previous_model(
    spark, tmp_path, feed, model, crashing
):
    table = StoredTable(spark, str(tmp_path))
    scoring.backfill(feed, model, 1, "snapshot_id", table)
    with crashing():
        scoring.backfill(feed, model, 2, "snapshot_id", table)
    assert table.read().groupBy("model_id").count().collect() == [(1, 500)]
    scoring.backfill(feed, model, 2, "snapshot_id", table)
    assert table.read().groupBy("model_id").count().collect() == [(2, 500)]


def test_latest_scores_merge_is_idempotent_and_order_independent(
    spark, tmp_path, feed, model, crashing
):
    full_load_table = LatestScoresTable(spark, str(tmp_path / "at-once"), model)
    full_load_table.merge(feed)
    months = list_arrival_months(feed)
    incremental_table = LatestScoresTable(spark, str(tmp_path / "by-month"), model)
    with crashing():
        incremental_table.merge_month(feed, months[0])
    for month_start in [*reversed(months), months[1]]:
        incremental_table.merge_month(feed, month_start)
    assert_same_rows(
        incremental_table.read().collect(), full_load_table.read().collect()
    )


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert create_scratch_folder(session, "test").startswith(
        f"{tmp_path}/tabforest-test-"
    )


def test_short_lived_scratch_removes_only_folders_created_in_scope(spark):
    outer_dir = create_scratch_folder(spark, "test")
    with short_lived_scratch():
        scoped_dir = create_scratch_folder(spark, "test")
        assert exists(spark, scoped_dir)
    assert exists(spark, outer_dir) and not exists(spark, scoped_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
