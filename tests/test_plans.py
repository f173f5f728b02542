"""Physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest

from tabforest import answer, featurize
from tabforest.operators import parallelism
from tabforest.plans import evaluation, workforce
from tabforest.presets import SCORING_SCHEMA, STAFF_SPEC
from tabforest.queries import inputs
from tabforest.queries.encoding import codebook_lookup
from tabforest.queries.serving import requests_model_in_force
from tabforest.sources.arrivals import (
    partition_by_arrival_month,
    filter_received_between,
)
from tabforest.sources.scratch import materialize

MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def session(spark):
    """Session with auto-broadcast joins and AQE disabled, so plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def feed(session, small_dir):
    return inputs.snapshots(session, small_dir)


@pytest.fixture(scope="module")
def current(session, small_dir):
    return inputs.current_model(session, small_dir)


def test_scoring_plan_has_no_shuffle_join_or_python_udf(plan, feed, current):
    assert not re.search("Exchange|Join|Python|Arrow", plan(current.transform(feed)))


def test_scoring_preserves_predicate_pushdown_and_column_pruning(plan, feed, current):
    scored_df = (
        current.transform(feed)
        .filter("snapshot_id > 7")
        .select("snapshot_id", "prediction")
    )
    plan_text = plan(scored_df)
    assert "GreaterThan(snapshot_id,7)" in plan_text
    assert "over18" not in plan_text and "taken_at" not in plan_text


def test_codebook_lookup_scans_only_required_columns(plan, session, small_dir):
    assert (
        "Output [5]"
        in plan(codebook_lookup(session, small_dir)).partition("Batched")[0]
    )


def test_prediction_filter_does_not_reevaluate_trees(plan, feed, current):
    scored_df = current.transform(feed)
    filtered_df = scored_df.filter("prediction > 0.1 AND prediction < 0.9")
    assert plan(filtered_df).count("if (") == plan(scored_df).count("if (")


def test_payloads_are_parsed_once_and_not_shuffled(plan, session, small_dir, current):
    plan_text = plan(
        answer(inputs.requests(session, small_dir), current, SCORING_SCHEMA)
    )
    assert plan_text.count("from_json(ArrayType(ArrayType(ArrayType(") == 1
    (exchange,) = re.findall(
        r"Exchange\nInput .*\nArguments: hashpartitioning", plan_text
    )
    assert "payload" not in exchange


def test_requests_are_scanned_and_parsed_once_for_all_models(plan, session, small_dir):
    plan_text = plan(requests_model_in_force(session, small_dir))
    assert plan_text.count("score_requests.parquet") == 1
    assert plan_text.count("from_json(ArrayType(ArrayType(ArrayType(") == 1


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_date_range_filter_prunes_partitions(session, odd_dir):
    feed = inputs.snapshots(session, odd_dir)
    by_day = materialize(
        feed.selectExpr("*", "to_date(received_at) received_day"), "received_day"
    )
    for df, end in (
        (partition_by_arrival_month(feed), date(2025, 3, 1)),
        (by_day, date(2025, 2, 2)),
    ):
        expected = filter_received_between(feed, date(2025, 2, 1), end).count()
        assert 0 < expected < feed.count()
        assert (
            count_scanned_rows(filter_received_between(df, date(2025, 2, 1), end))
            == expected
        )


def test_only_small_inputs_are_repartitioned(plan, session, tmp_path, monkeypatch):
    path = str(tmp_path / "100% odd+name")
    session.range(1_000).coalesce(1).write.parquet(path)
    df = session.read.parquet(path)
    assert "Exchange" in plan(parallelism.repartition_if_small(df))
    monkeypatch.setattr(parallelism, "SMALL_INPUT_BYTES", 100)
    assert parallelism.repartition_if_small(df) is df


def test_risk_ranking_aggregates_and_limits_before_shuffles(plan, feed, current):
    plan_text = plan(workforce.rank_highest_risk(feed, current))
    assert "partial_max(struct(" in plan_text
    assert re.search(r"row_number\(\), 20, Partial", plan_text)


def test_codegen_methods_stay_within_jit_size_limit(
    plan, session, small_dir, feed, current
):
    labelled_df = inputs.read_labelled_employees(session, small_dir)
    for result_df in (
        evaluation.error_summary(current.transform(labelled_df)),
        workforce.get_current_scores(feed, current, "department", "job_role"),
        current.transform_in_steps(feed).select("snapshot_id", "prediction"),
        featurize(
            inputs.employees(session, small_dir), STAFF_SPEC, ["record_id"]
        ).vectors,
        answer(inputs.requests(session, small_dir), current, SCORING_SCHEMA),
    ):
        method_sizes = map(
            int, re.findall(r"maxMethodCodeSize:(\d+)", plan(result_df, "codegen"))
        )
        assert max(method_sizes) <= MAX_COMPILED_METHOD_BYTES
