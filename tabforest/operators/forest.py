"""Spark ML stages for random forest regression.

MLlib trains the trees. They are then stored as plain data, so that a trained forest and one loaded
from a node table are scored, saved and explained in the same way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasWeightCol,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tabforest.errors import NoTrainingRowsError
from tabforest.functions.sql_text import quoted
from tabforest.operators.parallelism import limit_partition_size
from tabforest.operators.stages import Stage, stage_param
from tabforest.operators.tree_outputs import with_predictions
from tabforest.sources.scratch import create_scratch_folder, short_lived_scratch
from tabforest.trees import Forest, Node, NodeRow

# Default hyperparameters for MLlib's RandomForestRegressor.
FOREST_SETTINGS = {
    "numTrees": 10,
    "maxDepth": 5,
    "maxBins": 32,
    "impurity": "variance",
    "bootstrap": True,
    "featureSubsetStrategy": "onethird",
    "seed": 42,
}

# During training, a row with about 30 features takes 300 to 600 bytes.
ROWS_PER_FIT_TASK = 200_000

_BYTES_PER_BIN = 24
_MLLIB_MEGABYTES = 256
_MLLIB_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, leftChild: int, rightChild: int,
        split: struct<
            featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int
        >
    >"""


class ForestModel(Stage, Model, HasFeaturesCol, HasPredictionCol):
    """A forest without encoders. Predicts the mean tree output, or null if features are missing.

    For a 0/1 label the prediction is a score between 0 and 1. It is never thresholded.
    """

    nodes = stage_param("nodes", "the rows of the node table", list)

    def __init__(
        self,
        forest: Forest | None = None,
        featuresCol: str | None = None,
        predictionCol: str | None = None,
    ) -> None:
        nodes = forest.rows() if forest else None
        super().__init__(
            nodes=nodes, featuresCol=featuresCol, predictionCol=predictionCol
        )

    @property
    def forest(self) -> Forest:
        """The forest, rebuilt from the stored node rows."""
        return Forest.from_rows(self.getOrDefault(self.nodes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        forest = self.forest
        array_df = dataset.withColumn(
            "_features", _as_array(dataset.schema[self.getFeaturesCol()])
        )
        slot_cols = [f"_slot{slot}" for slot in range(max(forest.slots, default=0) + 1)]
        unpacked_df = array_df.selectExpr(
            "*",
            *(
                f"get(_features, {slot}) AS {name}"
                for slot, name in enumerate(slot_cols)
            ),
        )
        scored_df = with_predictions(
            unpacked_df, {self.getPredictionCol(): forest}, slot_cols
        )
        return scored_df.drop("_features", *slot_cols)


class ForestRegressor(Stage, Estimator, HasFeaturesCol, HasLabelCol, HasWeightCol):
    """Fits a random forest regressor on feature arrays or MLlib vectors.

    ``settings`` are parameters of MLlib's ``RandomForestRegressor`` that override
    ``FOREST_SETTINGS``. If ``slots`` is set, the trees split only on those slots but still take the
    full vector. A null label or vector fails the fit, and empty input raises
    :class:`NoTrainingRowsError`.

    Each category needs its own bin, so ``maxBins`` is raised to the size of the largest
    vocabulary. MLlib's split search takes time quadratic in that size.
    """

    settings = stage_param(
        "settings", "parameters for MLlib's RandomForestRegressor", dict
    )
    slots = stage_param(
        "slots", "the slots that trees may test", TypeConverters.toListInt
    )

    def __init__(
        self,
        featuresCol: str | None = None,
        labelCol: str | None = None,
        weightCol: str | None = None,
        slots: Sequence[int] | None = None,
        **settings,
    ) -> None:
        super().__init__(
            featuresCol=featuresCol,
            labelCol=labelCol,
            weightCol=weightCol,
            slots=slots,
            settings=FOREST_SETTINGS | settings,
        )

    def _fit(self, dataset: DataFrame) -> ForestModel:
        slots = self.getOrDefault(self.slots) if self.isSet(self.slots) else None
        weight_col = self.getWeightCol() if self.isSet(self.weightCol) else None
        train_df = to_training_points(
            dataset, self.getFeaturesCol(), self.getLabelCol(), weight_col, slots
        )
        settings = adjust_settings_for_categories(
            self.getOrDefault(self.settings), train_df
        )
        model = fit_cached(
            RandomForestRegressor(weightCol="weight", **settings), train_df
        )
        forest = _fill_empty_trees(
            extract_forest(dataset.sparkSession, model, slots), train_df
        )
        return ForestModel(forest, self.getFeaturesCol())


def to_training_points(
    df: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    weight_col: str | None = None,
    slots: Sequence[int] | None = None,
) -> DataFrame:
    """Select ``features`` (an MLlib vector of all or the given slots), ``label`` and ``weight``."""
    field = df.schema[features_col]
    values, cardinalities, metadata = (
        _as_array(field),
        category_cardinalities(field),
        {},
    )
    if slots is not None:
        values = F.array(*(F.get(values, slot) for slot in slots))
        cardinalities = {
            i: cardinalities[slot]
            for i, slot in enumerate(slots)
            if slot in cardinalities
        }
    if cardinalities:
        nominal_attrs = [
            {"idx": i, "num_vals": size} for i, size in cardinalities.items()
        ]
        num_attrs = (
            field.metadata["ml_attr"]["num_attrs"] if slots is None else len(slots)
        )
        metadata = {
            "ml_attr": {"attrs": {"nominal": nominal_attrs}, "num_attrs": num_attrs}
        }
    return df.select(
        array_to_vector(values).alias("features", metadata=metadata),
        F.expr(f"{quoted(label_col)} AS label"),
        F.expr(f"{quoted(weight_col) if weight_col else '1D'} AS weight"),
    )


def adjust_settings_for_categories(settings: Mapping, train_df: DataFrame) -> dict:
    """Return ``settings`` with ``maxBins`` and ``maxMemoryInMB`` raised to fit all categories."""
    cardinalities = category_cardinalities(train_df.schema["features"]).values()
    node_megabytes = sum(cardinalities) * _BYTES_PER_BIN // 2**20 + 1
    return {
        **settings,
        "maxBins": max([settings["maxBins"], *cardinalities]),
        "maxMemoryInMB": max(
            settings.get("maxMemoryInMB", _MLLIB_MEGABYTES), node_megabytes
        ),
    }


def fit_cached(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit an estimator on cached input, since MLlib scans it several times before copying it.

    Spark splits files among tasks by compressed size, but cached rows take many times that space.
    The cached partitions, which MLlib's copies inherit, are therefore sized by row count.
    """
    train_df = limit_partition_size(train_df, ROWS_PER_FIT_TASK).persist()
    try:
        if not train_df.count():
            raise NoTrainingRowsError
        return estimator.fit(train_df)
    finally:
        train_df.unpersist()


def extract_forest(
    spark: SparkSession, ensemble: Model, slots: Sequence[int] | None = None
) -> Forest:
    """Extract an MLlib model's trees by saving it, the only way to get node means and weights."""
    with short_lived_scratch():
        path = f"{create_scratch_folder(spark, 'forest')}/model"
        ensemble.write().session(spark).save(path)
        return read_mllib_forest(spark, path, slots)


def _fill_empty_trees(forest: Forest, train_df: DataFrame) -> Forest:
    """Make trees with an empty bootstrap sample predict the mean label instead of MLlib's 0.

    Empty samples can occur on very small training sets.
    """
    if all(tree.weight > 0 for tree in forest.trees):
        return forest
    mean, count = train_df.agg(F.avg("label"), F.count("*")).first()
    return Forest(
        tuple(
            tree if tree.weight else Node(mean, float(count)) for tree in forest.trees
        )
    )


def _as_array(field: StructField) -> Column:
    values = F.col(quoted(field.name))
    if isinstance(field.dataType, VectorUDT):
        return F.when(values.isNotNull(), vector_to_array(values))
    return values


def category_cardinalities(field: StructField) -> dict[int, int]:
    """Return the cardinality of each slot that has more than one category."""
    attrs = field.metadata.get("ml_attr", {}).get("attrs", {}).get("nominal", [])
    cardinalities = {
        attr["idx"]: attr.get("num_vals", len(attr.get("vals", ()))) for attr in attrs
    }
    return {slot: size for slot, size in cardinalities.items() if size > 1}


def read_mllib_forest(
    spark: SparkSession, path: str, slots: Sequence[int] | None = None
) -> Forest:
    """Read the trees of a saved MLlib ``RandomForestRegressionModel``.

    If the model was trained on a subset of slots, ``slots`` maps its feature indices back to them.
    """
    rows = []
    for tree_id, node in (
        spark.read.schema(_MLLIB_NODE_SCHEMA).parquet(f"{path}/data").collect()
    ):
        feature_index, values, num_categories = node.split
        if node.leftChild < 0:
            split = ("leaf", -1, 0.0, [])
        else:
            slot = feature_index if slots is None else slots[feature_index]
            if num_categories < 0:
                split = ("threshold", slot, values[0], [])
            else:
                split = ("category", slot, 0.0, [int(code) for code in values])
        children = (node.leftChild, node.rightChild)
        weight = node.impurityStats[0]
        rows.append(
            NodeRow(tree_id, node.id, *split, *children, node.prediction, weight)
        )
    return Forest.from_rows(rows)
