"""Batch scoring queries that apply saved models and write the predictions."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.operators.chains import fit_mllib_chain
from tabforest.operators.encoders import feature_pipeline
from tabforest.operators.forest import ForestRegressor
from tabforest.operators.model import FullModel
from tabforest.plans import scoring
from tabforest.plans.calibration import CalibrationCurve
from tabforest.plans.evaluation import scored_rows
from tabforest.presets import SCORING_SCHEMA, STAFF_SPEC
from tabforest.queries import inputs
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.scratch import materialize, create_scratch_folder
from tabforest.sources.tables import StoredTable, table_path


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current model's prediction for every snapshot, or null if it cannot be scored."""
    return scoring.score_table(
        spark,
        model_location=data_dir,
        input_path=table_path(data_dir, "staff_snapshots"),
        output=create_scratch_folder(spark, "predictions"),
        keys=["snapshot_id", "employee_number"],
        schema=SCORING_SCHEMA,
    )


def score_with_bare_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshot predictions using the bare forest and separately loaded encoders."""
    catalog = ModelCatalog(spark, data_dir)
    bare_entry = catalog.newest("bare")
    model = FullModel(catalog.encoders(bare_entry), catalog.forest_model(bare_entry))
    scored = model.transform_in_steps(inputs.snapshots(spark, data_dir))
    return scoring.write_predictions(
        scored, create_scratch_folder(spark, "predictions"), ["snapshot_id"]
    )


def score_with_user_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each snapshot with two Spark ML pipelines, before and after a save/load round trip."""
    records = inputs.read_usable_employees(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    custom_pipeline = Pipeline(
        stages=[feature_pipeline(STAFF_SPEC, on_invalid="skip"), ForestRegressor()]
    )
    models = {
        "custom": custom_pipeline.fit(records),
        "stock": fit_mllib_chain(records, STAFF_SPEC),
    }

    def score_round_trip(kind: str) -> DataFrame:
        scratch_dir = create_scratch_folder(spark, "chain")
        input_path = table_path(data_dir, "staff_snapshots")
        models[kind].save(f"{scratch_dir}/model")
        after_df = scoring.score_table(
            spark,
            f"{scratch_dir}/model",
            input_path,
            f"{scratch_dir}/output",
            ["snapshot_id"],
            SCORING_SCHEMA,
        )
        before_df = (
            models[kind]
            .transform(snapshots)
            .selectExpr("snapshot_id", "prediction AS before")
        )
        return (
            after_df.distinct()
            .join(before_df.distinct(), "snapshot_id", "left")
            .select(
                F.lit(kind).alias("chain_kind"),
                "snapshot_id",
                F.isnotnull("prediction").alias("scorable"),
                F.col("before").alias("prediction_before"),
                F.col("prediction").alias("prediction_after"),
            )
        )

    return score_round_trip("custom").union(score_round_trip("stock"))


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current model's prediction for every data row in the CSV exports."""
    scored = inputs.current_model(spark, data_dir).transform(
        inputs.read_staff_exports(spark, data_dir)
    )
    output = create_scratch_folder(spark, "predictions")
    return scoring.write_predictions(scored, output, ["file_name", "employee_number"])


def write_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write predictions by arrival date, reprocess the last day and return stored daily totals."""
    snapshots = inputs.snapshots(spark, data_dir)
    model = inputs.current_model(spark, data_dir)
    schema = "snapshot_id long, prediction double, received_day date"
    table = StoredTable(spark, create_scratch_folder(spark, "daily"), schema)
    scoring.publish_daily(snapshots, model, "snapshot_id", table)
    if last_day := snapshots.agg(F.to_date(F.max("received_at"))).first()[0]:
        scoring.publish_daily(snapshots, model, "snapshot_id", table, last_day)
    return (
        table.read()
        .groupBy("received_day")
        .agg(
            F.count("*").alias("written_rows"),
            F.count("prediction").alias("scored_rows"),
            F.sum("prediction").alias("prediction_sum"),
        )
    )


def rescore_after_model_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshot scores with the previous model, then the current one, and compare them."""
    catalog = ModelCatalog(spark, data_dir)
    snapshots = inputs.snapshots(spark, data_dir)
    entries = [catalog.newest(skip=1), catalog.newest()]
    table = StoredTable(spark, create_scratch_folder(spark, "predictions"))
    previous_model, current_model = catalog.load(entries)
    old_scores = materialize(
        scoring.backfill(
            snapshots, previous_model, entries[0].model_id, "snapshot_id", table
        )
    )
    new_scores = scoring.backfill(
        snapshots, current_model, entries[1].model_id, "snapshot_id", table
    )
    return scoring.compare_predictions(old_scores, new_scores, "snapshot_id")


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot's score and attrition probability, calibrated on the labelled records."""
    catalog = ModelCatalog(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "chances")
    model = catalog.current_model()
    model_id = catalog.newest().model_id
    records = scored_rows(inputs.read_labelled_employees(spark, data_dir), model)
    CalibrationCurve.fit(records, model_id).save(spark, f"{scratch_dir}/curve")

    probability = CalibrationCurve.load(spark, f"{scratch_dir}/curve", model_id).chance(
        F.col("prediction")
    )
    scores = model.transform(inputs.snapshots(spark, data_dir)).select(
        "snapshot_id", "prediction"
    )
    calibrated_scores = scores.distinct().withColumn("leave_chance", probability)
    return StoredTable(spark, f"{scratch_dir}/output").replace(calibrated_scores)
