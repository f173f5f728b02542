"""Parse CSV exports, row batches and request payloads into typed rows."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.operators.parallelism import repartition_if_small
from tabforest.plans.ingest import CsvLoader, ingest_valid_batches
from tabforest.presets import SCORING_SCHEMA, STAFF_SCHEMA
from tabforest.queries import inputs
from tabforest.sources.csv_files import build_header_report
from tabforest.sources.line_archive import LINE_ORDER
from tabforest.sources.payloads import parse_payloads
from tabforest.sources.row_batches import parse_batches
from tabforest.sources.scratch import create_scratch_folder
from tabforest.sources.tables import read_table


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all data rows from the CSV exports, applying the schema by position."""
    return inputs.read_staff_exports(spark, data_dir)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export's header matches the staff schema's column names and order."""
    return build_header_report(
        inputs.read_archived_lines(spark, data_dir), STAFF_SCHEMA.names, LINE_ORDER
    )


def csv_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into a typed table, quarantine invalid rows and return counts per file."""
    loader = CsvLoader(spark, create_scratch_folder(spark, "load"), STAFF_SCHEMA)
    loader.load(inputs.create_export_folder(spark, data_dir))
    files = inputs.read_archived_lines(spark, data_dir).select("file_name").distinct()
    load_summary = files.join(loader.account(), "file_name", "left").fillna(0)
    return load_summary.withColumnRenamed("bad_value_rows", "bad_integer_rows")


def rows_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid row batches into typed rows. Rejected batches are reported with a reason."""
    parsed = parse_batches(
        repartition_if_small(read_table(spark, data_dir, "row_batches")), SCORING_SCHEMA
    )
    return ingest_valid_batches(
        parsed, ["batch_id"], create_scratch_folder(spark, "rejected")
    )


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid requests into typed rows. Rejected requests are reported with a reason."""
    requests = (
        inputs.requests(spark, data_dir).select("request_id", "payload").distinct()
    )
    parsed = parse_payloads(repartition_if_small(requests), SCORING_SCHEMA)
    return ingest_valid_batches(
        parsed, ["request_id"], create_scratch_folder(spark, "rejected")
    )
