"""Serve predictions for row batches and scoring requests, and report validation errors.

A requests table has ``request_id``, ``caller``, ``received_at`` and ``payload``. Rows with the same
``request_id`` are redeliveries. They are deduplicated after scoring, in the aggregation that builds
the response, so payloads are parsed map-side and only scores are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforest.functions.literals import literal_as_json
from tabforest.functions.sql_text import quoted, text_literal
from tabforest.functions.times import month_of, within
from tabforest.operators.encoders import FeatureEncoding
from tabforest.operators.model import FullModel
from tabforest.operators.parallelism import repartition_if_small
from tabforest.operators.projections import with_pushdown_barrier
from tabforest.operators.tree_outputs import with_predictions
from tabforest.plans.scoring import open_model
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.payloads import parse_payloads
from tabforest.sources.row_batches import get_submitted_rows
from tabforest.sources.tables import StoredTable


def _score_rows(
    batches_df: DataFrame, model: FullModel | None, keys: Sequence[str]
) -> DataFrame:
    rows_df = get_submitted_rows(batches_df, keys)
    if model is None:
        score = F.expr("double(NULL) AS score")
    else:
        rows_df = model.transform(rows_df)
        score = F.expr("IF(bad_column IS NULL, prediction, NULL) AS score")
    return rows_df.select(*keys, "row_count", "row_pos", score)


def _build_responses(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Collecting is safe: each group is bounded by its batch, which arrived as a single value.
    scores = F.expr("sort_array(collect_set(struct(row_pos, score))).score AS scores")
    status_sql = """
        CASE WHEN row_count = 0 THEN 'empty'
             WHEN forall(scores, score -> score IS NOT NULL) THEN 'ok'
             ELSE 'error' END"""
    return (
        scored_df.groupBy(*keys, "row_count")
        .agg(scores)
        .withColumn("status", F.expr(status_sql))
        .select(
            *keys, "status", F.expr("IF(status = 'ok', scores, NULL) AS predictions")
        )
    )


def serve_batches(
    batches_df: DataFrame, model: FullModel | None, keys: Sequence[str]
) -> DataFrame:
    """Return one response per parsed batch: ``keys``, ``status`` and ``predictions`` in row order.

    The status is ``empty``, ``ok``, or ``error`` if any row is malformed or unscorable or there is
    no model. Only ``ok`` responses have predictions. An invalid batch never affects other batches
    or fails the job.
    """
    return _build_responses(_score_rows(batches_df, model, keys), keys)


def _bind_requests(
    requests_df: DataFrame, schema: StructType, keys: Sequence[str]
) -> DataFrame:
    return parse_payloads(
        repartition_if_small(requests_df.select(*keys, "payload")), schema
    )


def answer(
    requests_df: DataFrame, model: FullModel | None, schema: StructType
) -> DataFrame:
    """Parse payloads against ``schema`` and return one response per ``request_id``.

    See :func:`serve_batches` for the response format.
    """
    keys = ["request_id"]
    return serve_batches(_bind_requests(requests_df, schema, keys), model, keys)


def normalize_literal_payloads(requests_df: DataFrame) -> DataFrame:
    """Convert Python literal payloads to JSON in a batch or streaming DataFrame."""
    return requests_df.withColumn("payload", literal_as_json(requests_df.payload))


def serve_table(
    spark: SparkSession,
    model_location: str,
    requests_path: str,
    output: str,
    schema: StructType,
) -> DataFrame:
    """Score a Parquet table of requests, then write and return one response per request."""
    model = open_model(spark, model_location)
    responses_df = answer(spark.read.parquet(requests_path), model, schema)
    return StoredTable(spark, output).replace(responses_df)


def serve_as_of(
    requests_df: DataFrame, catalog: ModelCatalog, schema: StructType
) -> DataFrame:
    """Score each request with the latest full model saved as of its ``received_at`` time.

    Requests are scanned and parsed once, and each forest scores only rows from its active period.
    """
    entries = catalog.of_kind("full")
    active_model_id = F.lit(None).cast("long")
    for entry in entries:
        is_available = within("received_at", entry.saved_at, None)
        active_model_id = F.when(is_available, entry.model_id).otherwise(
            active_model_id
        )

    keys = ["request_id", "model_id"]
    batches_df = _bind_requests(
        requests_df.withColumn("model_id", active_model_id), schema, keys
    )
    rows_df = get_submitted_rows(batches_df, keys).withColumn(
        "score", F.lit(None).cast("double")
    )
    for entry, model in zip(entries, catalog.load(entries)):
        should_score = (F.col("model_id") == entry.model_id) & F.isnull("bad_column")
        encoding = model.coding
        forests_by_col = {"prediction": model.forest}
        scored_df = with_predictions(
            encoding.apply(rows_df), forests_by_col, encoding.slots, should_score
        )
        rows_df = scored_df.withColumn(
            "score", F.coalesce("score", "prediction")
        ).select(rows_df.columns)
    return _build_responses(rows_df, keys)


def _validate_request_rows(
    requests_df: DataFrame,
    encoding: FeatureEncoding,
    schema: StructType,
    keys: Sequence[str],
) -> DataFrame:
    """Return every submitted row with its first error, if any, in ``fault`` and ``col_name``."""
    features = [name for name in schema.names if name in encoding.spec.features]
    missing_cases_sql = " ".join(
        f"WHEN {quoted(name)} IS NULL THEN {text_literal(name)}" for name in features
    )
    unknown_category_exprs = [
        F.when(F.isnull(quoted(encoding.slot_of(name))), name)
        for name in features
        if name in encoding.spec.text_features
    ]
    rows_df = encoding.apply(
        get_submitted_rows(_bind_requests(requests_df, schema, keys), keys)
    ).select(
        *keys,
        "row_count",
        "row_pos",
        "has_shape",
        "bad_column",
        F.expr(f"CASE {missing_cases_sql} END AS missing"),
        F.coalesce(*unknown_category_exprs, F.expr("string(NULL)")).alias("unknown"),
    )
    first_error_sql = """
        CASE WHEN row_count = 0 THEN NULL
             WHEN row_count IS NULL THEN array('unreadable', NULL)
             WHEN NOT has_shape THEN array('shape', NULL)
             WHEN bad_column IS NOT NULL THEN array('type', bad_column)
             WHEN missing IS NOT NULL THEN array('missing', missing)
             WHEN unknown IS NOT NULL THEN array('unknown', unknown) END"""
    return with_pushdown_barrier(rows_df, "fault", F.expr(first_error_sql)).selectExpr(
        *keys, "row_count", "row_pos", "fault[0] AS fault", "fault[1] AS col_name"
    )


def row_faults(
    requests_df: DataFrame, encoding: FeatureEncoding, schema: StructType
) -> DataFrame:
    """Validate requests against a model's ``encoding`` and return one error per invalid row.

    ``fault`` is the first failed check among ``shape``, ``type``, ``missing`` and ``unknown``, and
    ``col_name`` is the first column that fails it. A payload that is not a JSON array is reported
    as ``unreadable``, with ``row_pos`` -1.
    """
    return (
        _validate_request_rows(requests_df, encoding, schema, ["request_id"])
        .filter("fault IS NOT NULL")
        .selectExpr(
            "request_id", "coalesce(row_pos, -1) AS row_pos", "fault", "col_name"
        )
        .distinct()
    )


def outcomes_by_caller(
    requests_df: DataFrame, encoding: FeatureEncoding, schema: StructType
) -> DataFrame:
    """Aggregate request outcomes by caller and month, using only the model's ``encoding``."""
    keys = ["request_id", "caller", "month_start"]
    monthly_df = requests_df.withColumn("month_start", month_of("received_at"))
    return (
        _validate_request_rows(monthly_df, encoding, schema, keys)
        .groupBy(*keys, "row_count")
        .agg(
            F.expr("count_if(coalesce(row_pos, 0) = 0) AS deliveries"),
            F.expr("count(fault) > 0 AS failed"),
        )
        .groupBy("caller", "month_start")
        .agg(
            F.expr("sum(deliveries) AS deliveries"),
            F.expr("count_if(NOT failed AND row_count > 0) AS ok_requests"),
            F.expr("count_if(row_count = 0) AS empty_requests"),
            F.expr("count_if(failed) AS error_requests"),
            F.expr("sum(IF(failed, 0, row_count)) AS rows_scored"),
        )
    )
