"""Queries that split the data and train, save and select attrition models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.functions.validity import is_trainable
from tabforest.operators import split
from tabforest.operators.labels import usable_rows
from tabforest.operators.model import FullModel
from tabforest.plans import selection, special_forests
from tabforest.plans.explanation import feature_importance
from tabforest.plans.features import validate_rows
from tabforest.plans.group_models import GroupModels
from tabforest.plans.scoring import open_model
from tabforest.plans.serving import serve_table
from tabforest.plans.training import fit_model, train
from tabforest.presets import SCORING_SCHEMA, STAFF_SPEC
from tabforest.queries import inputs
from tabforest.sources.model_store import save_model
from tabforest.sources.scratch import materialize, create_scratch_folder
from tabforest.sources.tables import StoredTable, create_local_df, table_path
from tabforest.trees import NODE_COLUMNS


def _fit_on_all_records(
    spark: SparkSession, data_dir: str
) -> tuple[FullModel, DataFrame]:
    records = inputs.read_labelled_employees(spark, data_dir)
    usable_records = validate_rows(
        records, is_trainable(records.schema, STAFF_SPEC), "unusable"
    ).kept
    return fit_model(usable_records, STAFF_SPEC), usable_records


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an 80/20 train/validation split of the staff records and return the assignments."""
    records = split.random_split(inputs.employees(spark, data_dir), row_id="record_id")
    split_table = StoredTable(spark, create_scratch_folder(spark, "split"))
    return split_table.replace(records, partition_by="split_name").select(
        "record_id", "split_name"
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staff record a deterministic bucket and split, keyed by employee number."""
    records = split.keyed_split(inputs.employees(spark, data_dir), "employee_number")
    return records.select("record_id", "employee_number", "bucket_no", "split_name")


def train_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from CSV exports; return each usable row's split and prediction."""
    run = train(
        inputs.read_staff_exports(spark, data_dir),
        STAFF_SPEC,
        create_scratch_folder(spark, "model"),
    )
    return run.model.transform(run.rows.filter("split_name IS NOT NULL")).select(
        "employee_number",
        *STAFF_SPEC.indexed,
        "label",
        "split_name",
        "prediction",
        F.lit(run.assessment.rmse).cast("double").alias("valid_rmse"),
    )


def train_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model from staff records split by employee; return counts and metrics."""
    records = inputs.employees(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    run = train(records, STAFF_SPEC, model_dir, split_key="employee_number")
    return run.assessment.to_frame(spark).drop("train_rmse")


def train_then_answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and then the serving job, sharing only the model directory."""
    scratch_dir = create_scratch_folder(spark, "life-cycle")
    model_dir = f"{scratch_dir}/model"
    requests_path = table_path(data_dir, "score_requests")
    train(
        inputs.employees(spark, data_dir),
        STAFF_SPEC,
        model_dir,
        split_key="employee_number",
    )
    responses = serve_table(
        spark, model_dir, requests_path, f"{scratch_dir}/replies", SCORING_SCHEMA
    )
    row_count = F.array_size("predictions").alias("row_count")
    return responses.select("request_id", "status", row_count, "predictions")


def retrain_replace_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the snapshots after overwriting a saved model with a retrained one.

    The first model is trained on the CSV exports, the second on the exports and staff records.
    """
    model_dir = create_scratch_folder(spark, "model")
    csv_records = usable_rows(inputs.read_staff_exports(spark, data_dir), STAFF_SPEC)
    csv_records = materialize(csv_records.drop("file_name"))
    records = inputs.read_usable_employees(spark, data_dir).drop("record_id")
    for train_df in (csv_records, csv_records.unionByName(records)):
        save_model(spark, fit_model(train_df, STAFF_SPEC), model_dir)
    scored = open_model(spark, model_dir).transform(inputs.snapshots(spark, data_dir))
    deduplicated = scored.select("snapshot_id", "prediction").distinct()
    return deduplicated.selectExpr(
        "snapshot_id", "prediction IS NOT NULL AS scorable", "prediction"
    )


def bare_forest_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score usable records before and after separately saving and reloading forest and encoders."""
    fitted_model, records = _fit_on_all_records(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "bare-forest")
    save_model(spark, fitted_model.forest_model, f"{scratch_dir}/forest")
    save_model(spark, fitted_model.encoders, f"{scratch_dir}/encoders")
    loaded_model = open_model(spark, f"{scratch_dir}/forest", f"{scratch_dir}/encoders")
    before_df = fitted_model.transform(records).withColumnRenamed(
        "prediction", "prediction_before"
    )
    return loaded_model.transform(before_df).selectExpr(
        "record_id", "label", "prediction_before", "prediction AS prediction_after"
    )


def forest_fit_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest on all usable records and return its node table."""
    model, _ = _fit_on_all_records(spark, data_dir)
    return create_local_df(spark, model.forest.rows(), NODE_COLUMNS)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default forest on all usable records and rank the features by importance."""
    model = fit_model(inputs.read_usable_employees(spark, data_dir), STAFF_SPEC)
    return feature_importance(spark, model)


def forest_role_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline predictions from a forest that uses job role as its only feature."""
    return special_forests.category_baseline(
        inputs.read_labelled_employees(spark, data_dir), "job_role"
    )


def forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable record's out-of-bag prediction, from the trees that did not sample it."""
    records = inputs.read_usable_employees(spark, data_dir)
    return special_forests.out_of_bag(records, STAFF_SPEC, "record_id")


def forest_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a model for each department with at least 100 training rows."""
    models = GroupModels(spark, create_scratch_folder(spark, "models"), STAFF_SPEC)
    return models.train(
        inputs.split_employees(spark, data_dir), "department", min_train_rows=100
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default forest on five folds by employee; return the error per fold."""
    return selection.cross_validate(
        inputs.split_employees(spark, data_dir), STAFF_SPEC, folds=5
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error using 1/8, 1/4, 1/2 and all of the training set."""
    records = inputs.split_employees(spark, data_dir)
    return selection.learning_curve(
        records, STAFF_SPEC, bucket_limits=(1000, 2000, 4000, 8000)
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation that drops the employee number, then personal attributes as well."""
    excluded_features = {
        "all": [],
        "no_identifier": ["employee_number"],
        "no_personal": ["employee_number", "age", "gender", "marital_status"],
    }
    records = inputs.split_employees(spark, data_dir)
    return selection.compare_feature_sets(records, STAFF_SPEC, excluded_features)


def compare_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the validation set with a forest, boosted trees and a linear model; save the best."""
    records = inputs.split_employees(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    return selection.compare_learners(records, STAFF_SPEC, "record_id", model_dir)


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search 10 and 30 trees at depths 3, 5 and 8 by validation error; save the best model."""
    records = inputs.split_employees(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    return selection.tune_grid(
        records, STAFF_SPEC, model_dir, tree_counts=(10, 30), depths=(3, 5, 8)
    )


def grow_forest_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ten trees at a time with early stopping and return the validation error at each step."""
    records = inputs.split_employees(spark, data_dir)
    model_dir = create_scratch_folder(spark, "model")
    return selection.grow_until_stable(records, STAFF_SPEC, model_dir)


def backward_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five forests, dropping seven features between fits; return importances and errors."""
    records = inputs.split_employees(spark, data_dir)
    return selection.eliminate_features(records, STAFF_SPEC, fits=5, drop=7)


def promote_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a newly trained model with the current one and select the better for serving."""
    records = inputs.split_employees(spark, data_dir)
    current_model = inputs.current_model(spark, data_dir)
    return selection.promote_if_better(
        records, STAFF_SPEC, current_model, create_scratch_folder(spark, "serving")
    )
