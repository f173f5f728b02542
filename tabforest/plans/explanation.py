"""Local (per-row) and global explanations of model predictions."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.functions.draws import weighted_choice_sql, uniform_sql
from tabforest.functions.metrics import rmse
from tabforest.functions.sql_text import double, quoted, text_literal
from tabforest.operators.model import FullModel
from tabforest.operators.parallelism import repartition_if_small
from tabforest.operators.projections import isolate_codegen
from tabforest.operators.split import SEED
from tabforest.operators.tree_outputs import (
    mean_output,
    feature_bin_indices,
    with_predictions,
    with_tree_outputs,
)
from tabforest.sources.tables import create_local_df
from tabforest.trees import Forest, Node


def feature_importance(spark: SparkSession, model: FullModel) -> DataFrame:
    """Rank a trained model's features by their share of the reduction in squared error."""
    features = model.spec.features
    ranking = enumerate(model.forest.importances(range(len(features))).items(), start=1)
    return create_local_df(
        spark,
        [
            (slot, features[slot], importance, rank)
            for rank, (slot, importance) in ranking
        ],
        "slot int, col_name string, importance double, importance_rank int",
    )


def _compute_tree_outputs(df: DataFrame, model: FullModel, forest: Forest) -> DataFrame:
    """Add the ``tree_outputs`` of ``forest`` and keep only the rows that ``model`` can score."""
    outputs_df = with_tree_outputs(model.coding.apply(df), forest, model.coding.slots)
    return outputs_df.filter("tree_outputs IS NOT NULL")


def tree_disagreement(df: DataFrame, model: FullModel, key_col: str) -> DataFrame:
    """Return the prediction and the min, max and stddev of the tree outputs per scorable key."""
    forest = model.forest
    tree_indices = range(len(forest.trees))
    sum_squares_sql = " + ".join(
        f"pow(tree_outputs[{i}] - prediction, 2)" for i in tree_indices
    )
    return (
        _compute_tree_outputs(df, model, forest)
        .withColumn("prediction", mean_output(tree_indices))
        .selectExpr(
            quoted(key_col),
            "prediction",
            "array_min(tree_outputs) AS lowest_tree",
            "array_max(tree_outputs) AS highest_tree",
            f"sqrt(({sum_squares_sql}) / {len(tree_indices)}) AS tree_stddev",
        )
        .distinct()
    )


def _index_leaves(
    node: Node, contribs: dict[int, float], paths: list[dict[int, float]]
) -> Node:
    """Return a copy of the tree with each leaf's mean replaced by its index.

    Appends the per-slot contributions of each root-to-leaf path to ``paths``.
    """
    if not node.children:
        paths.append(contribs)
        return Node(len(paths) - 1)
    subtotal = contribs.get(node.slot, 0.0)
    children = (
        _index_leaves(
            child, contribs | {node.slot: subtotal + (child.mean - node.mean)}, paths
        )
        for child in node.children
    )
    return replace(node, children=tuple(children))


def _compute_contributions(df: DataFrame, model: FullModel, key_col: str) -> DataFrame:
    """Return each feature's mean contribution across trees as ``_amount<n>``, per scorable key.

    Within a tree, contributions depend only on the leaf, so they are looked up by leaf index.
    """
    trees = model.forest.trees
    indexed_trees = []
    terms_by_slot = defaultdict(list)
    for tree_idx, tree in enumerate(trees):
        paths: list[dict[int, float]] = []
        indexed_trees.append(_index_leaves(tree, {}, paths))
        for slot in {slot for path in paths for slot in path}:
            leaf_contribs = ", ".join(double(path.get(slot, 0)) for path in paths)
            terms_by_slot[slot].append(f"get(array({leaf_contribs}), _leaf{tree_idx})")

    def mean_contribution(slot: int) -> Column:
        mean = F.expr(f"({' + '.join(terms_by_slot[slot]) or '0D'}) / {len(trees)}")
        return isolate_codegen(mean).alias(f"_amount{slot}")

    leaf_exprs = (f"int(tree_outputs[{i}]) AS _leaf{i}" for i in range(len(trees)))
    leaves_df = _compute_tree_outputs(
        df, model, Forest(tuple(indexed_trees))
    ).selectExpr(quoted(key_col), *leaf_exprs)
    return leaves_df.distinct().select(
        quoted(key_col), *map(mean_contribution, range(len(model.spec.features)))
    )


def top_feature_contributions(
    df: DataFrame, model: FullModel, key_col: str, top: int = 3
) -> DataFrame:
    """Return the ``top`` features by absolute contribution for each scorable key.

    Each split on the decision path attributes the change in node mean to the split feature. A
    feature's ``contribution`` is averaged across trees, so the contributions plus the mean of the
    root nodes sum to the prediction.
    """
    contribs_df = _compute_contributions(df, model, key_col)
    contrib_cols = contribs_df.columns[1:]
    # Sorting primitives is cheap, so find the cut-off first and sort only the structs that meet it.
    magnitudes_sql = f"array({', '.join(f'abs({column})' for column in contrib_cols)})"
    cut_off_sql = (
        f"get(sort_array({magnitudes_sql}), {max(len(contrib_cols) - top, 0)})"
    )
    structs_sql = ", ".join(
        f"IF(abs({column}) >= _cut_off AND {column} != 0, "
        f"struct(-abs({column}) AS size, {slot} AS slot, {column} AS amount), NULL)"
        for slot, column in enumerate(contrib_cols)
    )
    top_features_sql = (
        f"slice(sort_array(array_compact(array({structs_sql}))), 1, {top:d})"
    )
    names_sql = ", ".join(map(text_literal, model.spec.features))
    return (
        contribs_df.withColumn("_cut_off", F.expr(cut_off_sql))
        .selectExpr(quoted(key_col), f"{top_features_sql} AS leading")
        .select(quoted(key_col), F.posexplode_outer("leading"))
        .filter("pos IS NOT NULL")
        .selectExpr(
            quoted(key_col),
            "pos + 1 AS reason_rank",
            f"array({names_sql})[col.slot] AS col_name",
            "col.amount AS contribution",
        )
    )


def _slot_columns(model: FullModel) -> list[str]:
    return [f"_slot{slot}" for slot in range(len(model.spec.features))]


def _select_scorable_rows(df: DataFrame, model: FullModel, *columns: str) -> DataFrame:
    """Select ``columns`` and the encoded features from the scorable rows.

    Small inputs are repartitioned because callers explode each row into many.
    """
    slot_aliases = zip(model.coding.slots, _slot_columns(model))
    slot_exprs = (f"{quoted(name)} AS {alias}" for name, alias in slot_aliases)
    return repartition_if_small(
        model.coding.scorable(df).selectExpr(*columns, *slot_exprs)
    )


def _score_perturbed(
    df: DataFrame, model: FullModel, perturbed_slots: Iterable[int]
) -> DataFrame:
    """Score each row with feature ``slot``, one of ``perturbed_slots``, replaced by ``value``."""
    slots = _slot_columns(model)
    df = df.withColumns(
        {
            slots[i]: F.expr(f"IF(slot = {i}, value, double({slots[i]}))")
            for i in perturbed_slots
        }
    )
    return with_predictions(df, {"prediction": model.forest}, slots)


def partial_dependence(
    df: DataFrame, model: FullModel, grids: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean prediction over scorable rows with one feature fixed at each grid value.

    Grid values for string features are category codes. All grid points are scored in one scan.
    """
    slots = {name: model.spec.features.index(name) for name in grids}
    points = sorted(
        {(slots[name], float(value), name) for name in grids for value in grids[name]}
    )
    points_sql = ", ".join(f"({slot}, {double(value)})" for slot, value, _ in points)
    exploded_df = _select_scorable_rows(df, model).selectExpr(
        "*", f"inline(array({points_sql})) AS (slot, value)"
    )
    means_df = (
        _score_perturbed(exploded_df, model, slots.values())
        .groupBy("slot", "value")
        .agg(F.count("*").alias("rows"), F.avg("prediction").alias("prediction_mean"))
    )
    grid_df = create_local_df(
        df.sparkSession, points, "slot int, value double, col_name string"
    )
    return grid_df.join(means_df, ["slot", "value"], "left").selectExpr(
        "col_name",
        "value AS grid_value",
        "coalesce(rows, 0) AS scored_rows",
        "prediction_mean",
    )


def _collect_replacement_values(
    features_df: DataFrame, model: FullModel
) -> dict[int, list[tuple[float, int]]]:
    """Collect a representative value and row count per bin for each feature the forest uses."""
    forest = model.forest
    bins_df = features_df.select(
        feature_bin_indices(forest, _slot_columns(model)).alias("numbers")
    )
    bin_counts_df = (
        bins_df.select(F.posexplode_outer("numbers")).groupBy("pos", "col").count()
    )
    thresholds = {slot: forest.thresholds(slot) for slot in forest.slots}
    replacements = defaultdict(list)
    for slot, bin_idx, count in sorted(bin_counts_df.collect()):
        if slot in thresholds:
            value = (
                bin_idx
                if thresholds[slot] is None
                else [*thresholds[slot], math.inf][bin_idx]
            )
            replacements[slot].append((value, count))
    return replacements


def permutation_importance(
    df: DataFrame, model: FullModel, id_col: str, seed: int = SEED
) -> DataFrame:
    """Compute the RMSE on labelled rows with each feature in turn randomly resampled.

    This needs no self-join or shuffle of the rows. The first pass builds a histogram of each
    feature over the forest's bins, and the second samples from it by hashing the unique ``id_col``.
    """
    features_df = _select_scorable_rows(
        df.filter("label IS NOT NULL"), model, quoted(id_col), "label"
    )
    replacements = _collect_replacement_values(features_df, model)
    baseline_slot = -1

    def sample_case_sql(slot: int) -> str:
        values, counts = zip(*replacements[slot])
        return f"WHEN {slot} THEN {weighted_choice_sql('draw', list(map(double, values)), counts)}"

    sampled_value = F.expr(
        f"CASE slot WHEN {baseline_slot} THEN 0D {' '.join(map(sample_case_sql, replacements))} END"
    )
    exploded_df = (
        features_df.withColumn("slot", F.explode(F.lit([baseline_slot, *replacements])))
        .withColumn("draw", F.expr(uniform_sql(seed, "slot", quoted(id_col))))
        .withColumn("value", isolate_codegen(sampled_value))
    )
    names_sql = ", ".join(map(text_literal, model.spec.features))
    return (
        _score_perturbed(exploded_df, model, replacements)
        .groupBy("slot")
        .agg(rmse().alias("rmse"))
        .selectExpr("map_from_entries(collect_list((slot, rmse))) AS errors")
        .selectExpr(f"posexplode(array({names_sql})) AS (slot, col_name)", "errors")
        .selectExpr(
            "slot",
            "col_name",
            f"errors[{baseline_slot}] AS base_rmse",
            f"coalesce(errors[slot], errors[{baseline_slot}]) AS shuffled_rmse",
        )
    )
