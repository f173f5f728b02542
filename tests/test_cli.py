"""End-to-end tests for the command-line jobs."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from tabforest import FeatureSpec, ModelError, StoredTable, load_model
from tabforest.cli import main
from tabforest.presets import STAFF_SCHEMA
from tabforest.queries import scoring_sql, serving_sql, streams_sql, training_sql
from tabforest.sources.tables import AppendOnlyTable, table_path
from tests import by_hand, made_up
from tests.duck import assert_matches_sql


def arguments(command: str, *flags: str, **options) -> list[str]:
    option_args = (
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    )
    return [command, *option_args, *flags]


def run(command: str, *flags: str, **options) -> None:
    main(arguments(command, *flags, **options))


def test_model_trained_from_csv_scores_in_subprocess(
    spark, odd_tables, odd_dir, tmp_path
):
    records = odd_tables["employees"]
    csv_path = tmp_path / "staff.csv"
    csv_rows = [
        STAFF_SCHEMA.names,
        *(map(row.get, STAFF_SCHEMA.names) for row in records),
    ]
    csv_path.write_text("\n".join(map(made_up.csv_line, csv_rows)), encoding="utf-8")
    model_dir = tmp_path / "model"
    output = tmp_path / "predictions"
    run("train", "--csv", "--check-header", input=csv_path, model=model_dir, trees=3)

    source = table_path(odd_dir, "employees")
    score_args = arguments(
        "score", model=model_dir, input=source, output=output, keys="record_id"
    )
    submit_args = "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
    subprocess.run(
        [sys.executable, "-m", "tabforest", *score_args],
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args},
        check=True,
        timeout=300,
    )
    model = load_model(spark, str(model_dir))
    forest, codes = model.forest, model.codes
    expected = {
        row["record_id"]: by_hand.score(forest, by_hand.vector(row, codes))
        for row in records
    }
    assert len(forest.trees) == 3
    assert dict(StoredTable(spark, str(output)).read().collect()) == pytest.approx(
        expected
    )


def test_custom_dataset_requires_only_schema_and_feature_spec(spark, tmp_path, capsys):
    spec = FeatureSpec(["rooms", "town"], indexed=["town"], target="rent")
    (tmp_path / "spec.json").write_text(spec.to_json())
    (tmp_path / "flats.csv").write_text(
        "town,rent,rooms\n" + "North,500,1\nSouth,900.5,3\n" * 200
    )
    requests = [{"request_id": 1, "payload": json.dumps([["South", 3], ["North", 1]])}]
    common_options = {
        "spec": tmp_path / "spec.json",
        "schema": "town string, rent double, rooms int",
        "model": tmp_path / "model",
    }
    run("train", "--csv", input=tmp_path / "flats.csv", **common_options)
    run("evaluate", "--csv", input=tmp_path / "flats.csv", **common_options)
    assert "|400|0|0.0|" in capsys.readouterr().out.replace(" ", "")
    source = made_up.write_file(
        "score_requests", requests, tmp_path / "requests.parquet"
    )
    run("answer", requests=source, output=tmp_path / "replies", **common_options)
    responses_df = StoredTable(spark, str(tmp_path / "replies")).read()
    assert responses_df.collect() == [(1, "ok", [900.5, 500.0])]


def test_train_and_score_match_columns_by_normalized_name(spark, odd_tables, tmp_path):
    records = odd_tables["employees"]
    columns = STAFF_SCHEMA.names[::-1]
    rename_map = {name: name.title().replace("_", "") for name in columns}
    csv_rows = [rename_map.values(), *(map(row.get, columns) for row in records)]
    (tmp_path / "staff.csv").write_text(
        "\n".join(map(made_up.csv_line, csv_rows)), encoding="utf-8"
    )
    model_dir, source, output = (
        tmp_path / name for name in ("model", "table", "output")
    )
    run(
        "train",
        "--csv",
        "--names",
        input=tmp_path / "staff.csv",
        model=model_dir,
        trees=2,
    )

    df = made_up.create_df(spark, "employees", records)
    df.withColumnsRenamed(rename_map).write.parquet(str(source))
    run(
        "score",
        "--names",
        model=model_dir,
        input=source,
        output=output,
        keys="record_id",
    )
    expected_df = (
        load_model(spark, str(model_dir))
        .transform(df)
        .select("record_id", "prediction")
    )
    assert dict(spark.read.parquet(str(output)).collect()) == dict(
        expected_df.collect()
    )


def test_stream_score(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "staff_snapshots")
    output = str(tmp_path / "output")
    key_args = ("--keys", "snapshot_id", "employee_number")
    checkpoint = tmp_path / "checkpoint"
    run(
        "stream-score",
        *key_args,
        model=odd_dir,
        input=source,
        output=output,
        checkpoint=checkpoint,
    )
    assert_matches_sql(
        spark.read.parquet(output), streams_sql.STREAM_SCORE_SNAPSHOTS, odd_dir
    )


def test_stream_answer(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "score_requests")
    output = str(tmp_path / "output")
    checkpoint = tmp_path / "checkpoint"
    run(
        "stream-answer",
        model=odd_dir,
        requests=source,
        output=output,
        checkpoint=checkpoint,
    )
    assert_matches_sql(
        AppendOnlyTable(spark, output).read(), serving_sql.ANSWER_REQUESTS, odd_dir
    )


def test_follow_mode_serves_model_from_stream_train(spark, odd_dir, tmp_path):
    def get_job_paths(job: str) -> dict:
        job_paths = {
            "output": tmp_path / job,
            "checkpoint": tmp_path / f"{job}-checkpoint",
        }
        return {"model": tmp_path / "model", **job_paths}

    run(
        "stream-train",
        input=table_path(odd_dir, "employees"),
        **get_job_paths("history"),
    )
    source = table_path(odd_dir, "score_requests")
    run(
        "stream-answer",
        "--follow",
        "--literals",
        requests=source,
        **get_job_paths("replies"),
    )
    responses = AppendOnlyTable(spark, str(tmp_path / "replies")).read().collect()
    assert {row.status for row in responses if row.model_version == 1} == {
        "ok",
        "empty",
        "error",
    }


def test_follow_mode_fails_to_start_without_model(spark, odd_dir, tmp_path):
    paths = {name: tmp_path / name for name in ("model", "output", "checkpoint")}
    with pytest.raises(ModelError, match="no complete model"):
        run(
            "stream-answer",
            "--follow",
            requests=table_path(odd_dir, "score_requests"),
            **paths,
        )
    assert not paths["output"].exists()


def test_published_model_supports_sql_only_scoring(spark, odd_tables, tmp_path):
    tables = {name: odd_tables[name] for name in ("employees", "staff_snapshots")}
    data_dir = made_up.write_tables(tables, tmp_path / "data")
    model_dir = tmp_path / "model"
    run("train", input=table_path(data_dir, "employees"), model=model_dir)
    run("publish", model=model_dir, data=data_dir)
    snapshots_df = spark.read.parquet(table_path(data_dir, "staff_snapshots"))
    scored_df = load_model(spark, str(model_dir)).transform(snapshots_df)
    predictions_df = scored_df.select("snapshot_id", "employee_number", "prediction")
    assert_matches_sql(predictions_df, scoring_sql.SCORE_WITH_SAVED_MODEL, data_dir)


def test_load_csv_prints_row_counts(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("size\n1\n2\nthree\n")
    run(
        "load-csv",
        input=tmp_path / "a.csv",
        schema="size int",
        output=tmp_path / "store",
    )
    assert "|3|2|0|1|" in capsys.readouterr().out.replace(" ", "")


def test_queries_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    run("list")
    assert "\nkeyed_split " in capsys.readouterr().out
    run("query", name="keyed_split", data=odd_dir, store=tmp_path)
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read(), training_sql.KEYED_SPLIT, odd_dir
    )


def test_missing_path_argument_exits_with_usage_error():
    with pytest.raises(SystemExit) as exc_info:
        run("score", model="somewhere")
    assert exc_info.value.code == 2
