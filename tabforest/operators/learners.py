"""Alternatives to the random forest: gradient-boosted trees and least-squares regression.

Both are fitted by MLlib on ``label`` and ``features``. Like the forest, their models predict null
for a row without features.
"""

from dataclasses import replace
from itertools import islice

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.functions.sql_text import double
from tabforest.operators.forest import (
    ForestModel,
    category_cardinalities,
    fit_cached,
    adjust_settings_for_categories,
    to_training_points,
    extract_forest,
)
from tabforest.operators.stages import Stage, stage_param
from tabforest.trees import Forest, Node

BOOSTING_SETTINGS = {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "seed": 42}


class ScoreClipper(Stage, Transformer):
    """Keeps ``prediction`` between 0 and 1, which only a forest does by itself."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        clip_sql = "CASE WHEN prediction < 0 THEN 0 WHEN prediction > 1 THEN 1 ELSE prediction END"
        return dataset.withColumn("prediction", F.expr(clip_sql))


class LinearModel(Stage, Transformer):
    """Adds ``prediction``: an intercept plus a term for each slot of ``features``."""

    intercept = stage_param("intercept", "the constant term", float)
    terms = stage_param(
        "terms", "per slot, a factor or else the effect of each category", list
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        def build_term(slot: int, weights: float | list[float]) -> Column:
            value = F.get("features", slot)
            if not isinstance(weights, list):
                return value * weights
            return F.get(
                F.expr(f"array({', '.join(map(double, weights))})"), value.cast("int")
            )

        terms = (
            build_term(*entry) for entry in enumerate(self.getOrDefault(self.terms))
        )
        intercept = F.lit(self.getOrDefault(self.intercept))
        return dataset.withColumn("prediction", sum(terms, intercept))


def fit_boosted_trees(rows: DataFrame, **settings) -> ForestModel:
    """Fit gradient-boosted trees, scaled so that their mean output equals the boosted sum."""

    def scale_tree(node: Node, factor: float) -> Node:
        children = tuple(scale_tree(child, factor) for child in node.children)
        return replace(node, mean=node.mean * factor, children=children)

    train_df = to_training_points(rows)
    gbt = GBTRegressor(
        **adjust_settings_for_categories(BOOSTING_SETTINGS | settings, train_df)
    )
    model = fit_cached(gbt, train_df)
    trees = extract_forest(rows.sparkSession, model).trees
    factors = (weight * len(trees) for weight in model.treeWeights)
    return ForestModel(Forest(tuple(map(scale_tree, trees, factors))))


def fit_least_squares(rows: DataFrame) -> LinearModel:
    """Fit a linear model with an intercept and one-hot encoding (last category dropped)."""
    field = rows.schema["features"]
    cardinalities = category_cardinalities(field)
    slots = range(field.metadata["ml_attr"]["num_attrs"])
    df = rows.selectExpr(
        "label", *(f"get(features, {slot}) AS slot{slot}" for slot in slots)
    )
    # Mean-centre numeric features: a large offset, as in an ID column, degrades solver precision.
    means = df.agg(*(F.avg(f"slot{slot}") for slot in slots)).first()
    numeric_means = {
        slot: means[slot] or 0.0 for slot in slots if slot not in cardinalities
    }
    df = df.withColumns(
        {f"x{i}": F.col(f"slot{i}") - mean for i, mean in numeric_means.items()}
    )
    for slot, size in cardinalities.items():
        metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
        df = df.withMetadata(f"slot{slot}", metadata)
        encoder = OneHotEncoder(inputCol=f"slot{slot}", outputCol=f"x{slot}")
        df = encoder.fit(df).transform(df)
    assembler = VectorAssembler(
        inputCols=[f"x{slot}" for slot in slots], outputCol="features"
    )
    model = fit_cached(
        LinearRegression(), assembler.transform(df).select("label", "features")
    )

    weights = iter(model.coefficients.toArray().tolist())
    terms = [
        (
            [*islice(weights, cardinalities[slot] - 1), 0.0]
            if slot in cardinalities
            else next(weights)
        )
        for slot in slots
    ]
    intercept_offset = sum(terms[slot] * mean for slot, mean in numeric_means.items())
    return LinearModel(intercept=model.intercept - intercept_offset, terms=terms)
