"""Input readers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tabforest.operators.encoders import FeatureEncoding
from tabforest.operators.labels import validate_and_label, usable_rows
from tabforest.operators.model import FullModel
from tabforest.plans.training import label_and_split
from tabforest.presets import STAFF_SCHEMA, STAFF_SPEC
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.csv_files import read_csv
from tabforest.sources.line_archive import restore_exports
from tabforest.sources.scratch import create_scratch_folder
from tabforest.sources.tables import read_table


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff records, including their attrition outcomes."""
    return read_table(spark, data_dir, "employees")


def read_labelled_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staff records, replacing ``attrition`` with ``label``."""
    return validate_and_label(employees(spark, data_dir), STAFF_SPEC)


def read_usable_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staff records that are complete and have a label."""
    return usable_rows(employees(spark, data_dir), STAFF_SPEC)


def split_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the staff records into training and validation sets by employee."""
    return label_and_split(employees(spark, data_dir), STAFF_SPEC, "employee_number")


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled staff snapshots to be scored."""
    return read_table(spark, data_dir, "staff_snapshots")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scoring requests."""
    return read_table(spark, data_dir, "score_requests")


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of labelled CSV exports, with one row per line."""
    return read_table(spark, data_dir, "employee_csv_lines")


def create_export_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived exports as CSV files in a new scratch folder and return its path."""
    folder = create_scratch_folder(spark, "exports")
    restore_exports(read_archived_lines(spark, data_dir), folder)
    return folder


def read_staff_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of the CSV exports using the staff schema."""
    return read_csv(spark, create_export_folder(spark, data_dir), STAFF_SCHEMA)


def read_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read orders inner-joined with their customers, keyed by ``row_id``."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderkey", "row_id"
    )
    customers = read_table(spark, data_dir, "customer")
    return orders.join(customers, orders.o_custkey == customers.c_custkey)


def current_model(spark: SparkSession, data_dir: str) -> FullModel:
    """Load the most recently saved full model from the model tables in ``data_dir``."""
    return ModelCatalog(spark, data_dir).current_model()


def load_current_encoding(spark: SparkSession, data_dir: str) -> FeatureEncoding:
    """Load the current model's code books and vocabularies, without its trees."""
    catalog = ModelCatalog(spark, data_dir)
    return FeatureEncoding(catalog.encoders(catalog.newest()))
