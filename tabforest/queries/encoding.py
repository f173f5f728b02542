"""Encode raw columns as labels and feature vectors, using single stages and full pipelines."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession

from tabforest.functions.codes import encode
from tabforest.functions.validity import all_present
from tabforest.operators.encoders import (
    build_assembler_stage,
    build_code_book_stages,
    feature_pipeline,
)
from tabforest.operators.labels import usable_rows
from tabforest.operators.split import TRAIN, keyed_split, filter_split
from tabforest.operators.stages import CodeBookEncoder, ColumnDropper, FeatureAssembler
from tabforest.operators.vocabulary import (
    CategoryIndexer,
    category_counts,
    index_categories,
    index_column,
)
from tabforest.plans.features import featurize, validate_rows
from tabforest.presets import ORDER_SPEC, STAFF_SPEC
from tabforest.queries import inputs
from tabforest.sources.model_store import load_model, save_model
from tabforest.sources.scratch import create_scratch_folder

PAY_AND_TENURE_COLUMNS = (
    "monthly_income",
    "age",
    "employee_number",
    "years_at_company",
    "years_in_current_role",
    "years_since_last_promotion",
    "stock_option_level",
    "num_companies_worked",
)


def _build_in_place_encoders() -> PipelineModel:
    code_books = STAFF_SPEC.code_books
    return PipelineModel(
        [CodeBookEncoder(codes, name) for name, codes in code_books.items()]
    )


def _save_and_reload(spark: SparkSession, stage: Params) -> Params:
    folder = create_scratch_folder(spark, "stage")
    save_model(spark, stage, folder)
    return load_model(spark, folder)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop constant columns from the staff records, ignoring case and missing columns."""
    dropper = ColumnDropper(["OVER18", "Employee_Count", "badge_colour"])
    return dropper.transform(inputs.employees(spark, data_dir))


def codebook_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each snapshot's four code book columns as integers, with null for unmapped values."""
    encoded_columns = (
        encode(name, STAFF_SPEC.code_books[name]).alias(f"{name}_code")
        for name in ("over_time", "gender", "marital_status", "business_travel")
    )
    return inputs.snapshots(spark, data_dir).select("snapshot_id", *encoded_columns)


def codebook_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the staff records in place and add ``travels`` using an overridden code book."""
    default_codes = STAFF_SPEC.code_books["business_travel"]
    travel_encoder = CodeBookEncoder(default_codes, "business_travel", "travels")
    travel_encoder.setCodes(travel_encoder.getCodes() | {"Travel_Frequently": 1})
    return _build_in_place_encoders().transform(
        travel_encoder.transform(inputs.employees(spark, data_dir))
    )


def derive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff records with ``attrition`` replaced by a 0/1 ``label``."""
    return inputs.read_labelled_employees(spark, data_dir)


def assemble_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the eight listed columns into a vector, counting and dropping rows with nulls."""
    records = inputs.employees(spark, data_dir)
    valid_records = validate_rows(
        records, all_present(records.schema, PAY_AND_TENURE_COLUMNS), "incomplete"
    ).kept
    assembler = FeatureAssembler(PAY_AND_TENURE_COLUMNS, handleInvalid="error")
    return assembler.transform(valid_records).select("record_id", "features")


def assemble_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble all numeric and encoded columns except the key and label, in schema order."""
    stages = [
        _build_in_place_encoders(),
        ColumnDropper([*STAFF_SPEC.dropped, *STAFF_SPEC.indexed]),
        FeatureAssembler(excludeCols=["record_id", "label"], handleInvalid="skip"),
    ]
    vectors = PipelineModel(stages).transform(
        inputs.read_labelled_employees(spark, data_dir)
    )
    return vectors.select("record_id", "label", "features")


def frequency_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build vocabularies with counts for the three free-text columns over all staff records."""
    return index_categories(
        category_counts(inputs.employees(spark, data_dir), STAFF_SPEC.indexed)
    )


def _index_snapshots(spark: SparkSession, data_dir: str, on_invalid: str) -> DataFrame:
    indexer = CategoryIndexer(STAFF_SPEC.indexed, on_invalid).fit(
        inputs.employees(spark, data_dir)
    )
    indexed = indexer.transform(inputs.snapshots(spark, data_dir))
    return indexed.select("snapshot_id", *map(index_column, STAFF_SPEC.indexed))


def index_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index snapshots using the staff vocabularies; unseen or null values share an extra index."""
    return _index_snapshots(spark, data_dir, "keep")


def index_skip_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index snapshots using the staff vocabularies, dropping rows with unseen or null values."""
    return _index_snapshots(spark, data_dir, "skip")


def featurize_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector for each usable staff record."""
    return featurize(
        inputs.employees(spark, data_dir), STAFF_SPEC, ["record_id"]
    ).vectors


def featurize_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize complete snapshots using vocabularies fitted on the snapshot feed."""
    return featurize(
        inputs.snapshots(spark, data_dir), STAFF_SPEC, ["snapshot_id"]
    ).vectors


def orders_featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize complete orders, applying the same encoders to a second domain."""
    return featurize(inputs.read_customer_orders(spark, data_dir), ORDER_SPEC).vectors


def feature_stages_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize both splits using a pipeline fitted on the training split only."""
    records = keyed_split(
        inputs.read_usable_employees(spark, data_dir), "employee_number"
    )
    pipeline_model = feature_pipeline(STAFF_SPEC, on_invalid="null").fit(
        filter_split(records, TRAIN)
    )
    return pipeline_model.transform(records).select(
        "record_id", "split_name", "label", "features"
    )


def stage_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload two stages individually, then apply them to the staff records."""
    stages = [
        ColumnDropper(["OVER18", *STAFF_SPEC.indexed]),
        CodeBookEncoder(STAFF_SPEC.code_books["marital_status"], "marital_status"),
    ]
    loaded_model = PipelineModel([_save_and_reload(spark, stage) for stage in stages])
    return loaded_model.transform(inputs.employees(spark, data_dir))


def nested_stages_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a nested pipeline on the staff records, save and reload it, then featurize snapshots."""
    pipeline = Pipeline(
        stages=[
            Pipeline(stages=build_code_book_stages(STAFF_SPEC)),
            Pipeline(stages=[CategoryIndexer(STAFF_SPEC.indexed, "null")]),
            build_assembler_stage(STAFF_SPEC, "skip"),
        ]
    )
    loaded_model = _save_and_reload(
        spark, pipeline.fit(inputs.read_usable_employees(spark, data_dir))
    )
    return loaded_model.transform(inputs.snapshots(spark, data_dir)).select(
        "snapshot_id", "features"
    )


def unfitted_stages_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload an unfitted pipeline, then fit and apply it to the usable export rows."""
    pipeline = _save_and_reload(spark, feature_pipeline(STAFF_SPEC))
    records = usable_rows(inputs.read_staff_exports(spark, data_dir), STAFF_SPEC)
    # The pipeline drops the columns it assembles, so keep a copy of employee_number.
    vectors = pipeline.fit(records).transform(
        records.withColumn("person", records.employee_number)
    )
    return vectors.selectExpr("person AS employee_number", "label", "features")
