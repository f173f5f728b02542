"""Train a separate model for each value of a string column."""

import hashlib
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.errors import ModelError
from tabforest.functions.sql_text import quoted
from tabforest.operators.joins import skew_safe_join
from tabforest.operators.model import FullModel
from tabforest.operators.parallelism import PARALLEL_FITS, run_concurrently
from tabforest.operators.split import TRAIN
from tabforest.plans.training import Holdout
from tabforest.sources.model_store import load_model, save_model
from tabforest.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tabforest.sources.tables import AppendOnlyTable, StoredTable, create_local_df
from tabforest.spec import FeatureSpec

_METRICS_SCHEMA = "group_value string, train_rows long, scored_rows long, baseline_rmse double, rmse double"
_GROUPS_IN_MEMORY = 1_000


class GroupModels:
    """Per-group models, each saved in its own directory so it can be loaded independently.

    Every group uses the same distributed fit as the training job, regardless of its size.
    """

    def __init__(self, spark: SparkSession, base_path: str, spec: FeatureSpec) -> None:
        self._spark = spark
        self._folder = base_path
        self._spec = spec
        self._table = StoredTable(spark, f"{base_path}/groups", _METRICS_SCHEMA)

    @short_lived_scratch()
    def train(
        self,
        split_df: DataFrame,
        group_col: str,
        min_train_rows: int = 100,
        parallel_fits: int = PARALLEL_FITS,
    ) -> DataFrame:
        """Train on ``split_df``, replace the existing models and return per-group metrics.

        The data is written once, partitioned by group, so each fit reads only its own partition.
        """
        valid_df = split_df.select(
            *map(quoted, self._spec.features),
            "label",
            "split_name",
            F.col(quoted(group_col)).alias("_group"),
        ).dropna(subset=["split_name", "_group"])
        counts_df = valid_df.groupBy("_group").agg(
            F.count("*").alias("_rows"),
            F.count_if(valid_df.split_name == TRAIN).alias("_train"),
        )
        groups_df = materialize(
            counts_df.filter(F.col("_train") >= min_train_rows).drop("_train")
        )
        staging_path = f"{create_scratch_folder(self._spark, 'groups')}/rows"
        eligible_df = skew_safe_join(valid_df, groups_df, "_group", "_rows")
        eligible_df.withColumn("group_digest", F.sha2("_group", 256)).write.parquet(
            staging_path, partitionBy="group_digest"
        )

        def fit_group(value: str) -> tuple:
            reader = self._spark.read.schema(valid_df.schema)
            partition_df = reader.parquet(
                f"{staging_path}/group_digest={_hashed_dir_name(value)}"
            )
            holdout = Holdout(partition_df, self._spec)
            model = holdout.model(holdout.fit())
            save_model(self._spark, model, self.folder_of(value))
            result = holdout.assess(model.forest)
            return (
                value,
                result.train_rows,
                result.scored_rows,
                result.baseline_rmse,
                result.rmse,
            )

        metrics_table = AppendOnlyTable(
            self._spark, create_scratch_folder(self._spark, "figures"), _METRICS_SCHEMA
        )
        for batch in batched(
            (row[0] for row in groups_df.toLocalIterator()), _GROUPS_IN_MEMORY
        ):
            results = run_concurrently(self._spark, fit_group, batch, parallel_fits)
            metrics_table.append(create_local_df(self._spark, results, _METRICS_SCHEMA))
        return self._table.replace(metrics_table.read()).withColumnRenamed(
            "group_value", group_col
        )

    def folder_of(self, value: str) -> str:
        """Return the directory where a group's model is saved."""
        return f"{self._folder}/{_hashed_dir_name(value)}"

    def load(self, value: str) -> FullModel:
        """Load a group's model, raising ``ModelError`` if the latest run did not train one."""
        if self._table.read().filter(F.col("group_value") == value).isEmpty():
            raise ModelError(f"{self._folder} has no model for {value!r}")
        return load_model(self._spark, self.folder_of(value))


def _hashed_dir_name(value: str) -> str:
    """Hash an arbitrary string to a filesystem-safe directory name."""
    return hashlib.sha256(value.encode()).hexdigest()
