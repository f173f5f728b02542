"""Queries that serve row batches and scoring requests, and report on request traffic."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.operators.parallelism import repartition_if_small
from tabforest.plans import serving
from tabforest.presets import SCORING_SCHEMA
from tabforest.queries import inputs
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.row_batches import parse_batches
from tabforest.sources.scratch import create_scratch_folder
from tabforest.sources.tables import read_table, table_path


def score_row_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's status and, on success, the current model's predictions in row order."""
    parsed_batches = parse_batches(
        repartition_if_small(read_table(spark, data_dir, "row_batches")), SCORING_SCHEMA
    )
    return serving.serve_batches(
        parsed_batches, inputs.current_model(spark, data_dir), ["batch_id"]
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request with the current model and write the responses."""
    return serving.serve_table(
        spark,
        model_location=data_dir,
        requests_path=table_path(data_dir, "score_requests"),
        output=create_scratch_folder(spark, "replies"),
        schema=SCORING_SCHEMA,
    )


def answer_literal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request, also accepting rows written as Python list or tuple literals."""
    requests = serving.normalize_literal_payloads(inputs.requests(spark, data_dir))
    return serving.answer(
        requests, inputs.current_model(spark, data_dir), SCORING_SCHEMA
    )


def requests_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request with the model that was active when it was received."""
    requests = inputs.requests(spark, data_dir)
    return serving.serve_as_of(requests, ModelCatalog(spark, data_dir), SCORING_SCHEMA)


def request_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and type of each request validation error for the current model."""
    requests = inputs.requests(spark, data_dir)
    encoding = inputs.load_current_encoding(spark, data_dir)
    return serving.row_faults(requests, encoding, SCORING_SCHEMA)


def request_outcomes_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, empty and failed requests and scored rows, per caller and month."""
    requests = inputs.requests(spark, data_dir)
    encoding = inputs.load_current_encoding(spark, data_dir)
    return serving.outcomes_by_caller(requests, encoding, SCORING_SCHEMA)
