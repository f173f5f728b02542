"""Model selection based on validation error.

Every job takes the output of :func:`tabforest.plans.training.label_and_split`, split by key.
Vocabularies are always fitted on the forest's training rows, never on validation rows. Independent
fits run concurrently, up to ``parallel_fits`` at a time.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforest.errors import NoTrainingRowsError
from tabforest.functions.draws import BUCKETS
from tabforest.functions.metrics import rmse
from tabforest.functions.sql_text import quoted
from tabforest.operators.forest import FOREST_SETTINGS, ForestRegressor
from tabforest.operators.learners import (
    ScoreClipper,
    fit_boosted_trees,
    fit_least_squares,
)
from tabforest.operators.model import FullModel
from tabforest.operators.parallelism import PARALLEL_FITS, run_concurrently
from tabforest.operators.split import TRAIN, VALID, filter_split
from tabforest.plans.evaluation import compare_models
from tabforest.plans.training import Holdout
from tabforest.sources.model_store import save_model
from tabforest.sources.scratch import materialize
from tabforest.sources.tables import create_local_df
from tabforest.spec import FeatureSpec

log = logging.getLogger(__name__)

_METRICS_SCHEMA = "scored_rows long, baseline_rmse double, rmse double"


def _build_report(
    df: DataFrame, records: Iterable[Mapping], schema_ddl: str
) -> DataFrame:
    columns = StructType.fromDDL(schema_ddl).names
    rows = ([record[name] for name in columns] for record in records)
    return create_local_df(df.sparkSession, rows, schema_ddl)


def _resplit(df: DataFrame, spec: FeatureSpec, split_expr: Column) -> Holdout:
    """Reassign usable rows to the split given by ``split_expr``; null leaves a row unassigned."""
    return Holdout(
        df.withColumn("split_name", F.when(F.isnotnull("split_name"), split_expr)), spec
    )


def cross_validate(
    df: DataFrame, spec: FeatureSpec, folds: int = 5, parallel_fits: int = PARALLEL_FITS
) -> DataFrame:
    """Run k-fold cross-validation over bucket ranges and return one row of metrics per fold."""
    df = materialize(df)

    def evaluate_fold(fold_no: int) -> dict:
        split_names = F.lit([VALID if i == fold_no else TRAIN for i in range(folds)])
        holdout = _resplit(
            df, spec, split_names[F.expr(f"int(bucket_no * {folds} DIV {BUCKETS})")]
        )
        return {"fold_no": fold_no, **holdout.assess(holdout.fit())._asdict()}

    results = run_concurrently(
        df.sparkSession, evaluate_fold, range(folds), parallel_fits
    )
    return _build_report(
        df, results, f"fold_no int, train_rows long, valid_rows long, {_METRICS_SCHEMA}"
    )


def learning_curve(
    df: DataFrame,
    spec: FeatureSpec,
    bucket_limits: Sequence[int],
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Fit a forest on the training buckets below each limit and return metrics per limit."""
    df = materialize(df)

    def evaluate_limit(limit: int) -> dict:
        is_included = F.expr(f"split_name = '{VALID}' OR bucket_no < {limit:d}")
        holdout = _resplit(df, spec, F.when(is_included, F.col("split_name")))
        return {
            "bucket_limit": limit,
            **holdout.assess(holdout.fit(), both_sides=True)._asdict(),
        }

    return _build_report(
        df,
        run_concurrently(df.sparkSession, evaluate_limit, bucket_limits, parallel_fits),
        "bucket_limit int, train_rows long, scored_rows long, "
        "baseline_rmse double, train_rmse double, rmse double",
    )


def compare_feature_sets(
    df: DataFrame,
    spec: FeatureSpec,
    excluded_features: Mapping[str, Sequence[str]],
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Run a feature ablation and return one row of metrics per named set of excluded features.

    All sets share the vocabularies and the validation rows, so only the features differ.
    """
    if unknown := {
        name for names in excluded_features.values() for name in names
    } - set(spec.features):
        raise ValueError(f"not features: {sorted(unknown)}")
    slot_sets = [
        [slot for slot, name in enumerate(spec.features) if name not in names]
        for names in excluded_features.values()
    ]
    holdout = Holdout(materialize(df), spec)
    forests = run_concurrently(
        df.sparkSession,
        lambda slots: holdout.fit(slots=slots),
        slot_sets,
        parallel_fits,
    )
    records = (
        {"feature_set": name, "feature_count": len(slots), **metrics._asdict()}
        for name, slots, metrics in zip(
            excluded_features, slot_sets, holdout.compare(forests)
        )
    )
    return _build_report(
        df, records, f"feature_set string, feature_count int, {_METRICS_SCHEMA}"
    )


def compare_learners(
    df: DataFrame,
    spec: FeatureSpec,
    id_col: str,
    model_dir: str,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Fit a forest, boosted trees and a linear model, and save the one with the lowest RMSE.

    Returns one row per ``learner`` and scorable validation row, with the prediction clipped to
    [0, 1], the learner's ``rmse`` and an ``is_best`` flag. Ties are broken alphabetically by
    learner name. Nothing is saved if there are no scorable validation rows.
    """
    learners = {
        "boosted": fit_boosted_trees,
        "forest": ForestRegressor().fit,
        "linear": fit_least_squares,
    }
    spark = df.sparkSession
    holdout = Holdout(df, spec)
    train_df = materialize(holdout.points)
    try:
        models = run_concurrently(
            spark, lambda fit: fit(train_df), learners.values(), parallel_fits
        )
    except NoTrainingRowsError:
        input_ddl = df.select(quoted(id_col), "label").schema.toDDL()
        result_ddl = "prediction double, rmse double, is_best boolean"
        return create_local_df(spark, [], f"learner string, {input_ddl}, {result_ddl}")

    scored_df = holdout.encoders.transform(filter_split(df, VALID))
    for name, model in zip(learners, models):
        clipped_df = ScoreClipper().transform(model.transform(scored_df))
        scored_df = clipped_df.withColumnRenamed("prediction", name)
    scored_df = materialize(scored_df.select(quoted(id_col), "label", *learners))
    scored_df = scored_df.dropna(subset=[*learners])
    rmse_by_learner = dict(zip(learners, scored_df.agg(*map(rmse, learners)).first()))
    best_learner = (
        None
        if None in rmse_by_learner.values()
        else min(rmse_by_learner, key=rmse_by_learner.get)
    )
    for name, model in zip(learners, models):
        log.info("validation RMSE of the %s model: %s", name, rmse_by_learner[name])
        if name == best_learner:
            save_model(
                spark,
                PipelineModel([holdout.encoders, model, ScoreClipper()]),
                model_dir,
            )

    rmse_col = F.coalesce(
        *(F.when(F.col("learner") == name, rmse_by_learner[name]) for name in learners)
    )
    return scored_df.unpivot(
        [quoted(id_col), "label"], [*learners], "learner", "prediction"
    ).select(
        "learner",
        quoted(id_col),
        "label",
        "prediction",
        rmse_col.cast("double").alias("rmse"),
        F.col("learner").eqNullSafe(best_learner).alias("is_best"),
    )


def tune_grid(
    df: DataFrame,
    spec: FeatureSpec,
    model_dir: str,
    tree_counts: Sequence[int],
    depths: Sequence[int],
) -> DataFrame:
    """Grid search tree counts and depths and save the best forest, preferring the smaller on ties.

    Only the largest forest is fitted. The others are derived by truncating it, which is equivalent
    to fitting with their parameters but needs no further passes over the data.
    """
    grid = sorted(product(tree_counts, depths))
    holdout = Holdout(df, spec)
    largest_forest = holdout.fit(numTrees=max(tree_counts), maxDepth=max(depths))
    forests = [
        largest_forest.cut(*params) if largest_forest else None for params in grid
    ]
    metrics = holdout.compare(forests)

    best_idx = None
    if metrics[0].scored_rows:
        best_idx = min(range(len(grid)), key=lambda i: metrics[i].rmse)
        log.info(
            "%d trees of depth %d are best, with RMSE %s",
            *grid[best_idx],
            metrics[best_idx].rmse,
        )
        save_model(df.sparkSession, holdout.model(forests[best_idx]), model_dir)
    records = (
        {
            "num_trees": num_trees,
            "max_depth": depth,
            "is_best": i == best_idx,
            **metrics[i]._asdict(),
        }
        for i, (num_trees, depth) in enumerate(grid)
    )
    return _build_report(
        df, records, f"num_trees int, max_depth int, {_METRICS_SCHEMA}, is_best boolean"
    )


def grow_until_stable(
    df: DataFrame,
    spec: FeatureSpec,
    model_dir: str,
    step: int = 10,
    max_trees: int = 60,
    min_gain: float = 0.0005,
) -> DataFrame:
    """Grow a forest ``step`` trees at a time with early stopping, and save the best one.

    Stops once RMSE improves by less than ``min_gain``. Existing trees are reused, so each
    iteration fits only the new trees.
    """
    holdout = Holdout(materialize(df), spec)
    forest, trials = None, []
    for num_trees in range(step, max_trees + 1, step):
        # MLlib adds the partition index to the seed, so space the seeds far apart.
        new_trees = holdout.fit(
            numTrees=step, seed=FOREST_SETTINGS["seed"] + (num_trees << 32)
        )
        forest = forest + new_trees if forest else new_trees
        (metrics,) = holdout.compare([forest])
        if not metrics.scored_rows:
            break
        trials.append((forest, metrics))
        if len(trials) > 1 and trials[-2][1].rmse - metrics.rmse < min_gain:
            break

    if trials:
        best_forest, _ = min(trials, key=lambda trial: trial[1].rmse)
        save_model(df.sparkSession, holdout.model(best_forest), model_dir)
    records = (
        {
            "num_trees": len(candidate.trees),
            "is_last": candidate is forest,
            **metrics._asdict(),
        }
        for candidate, metrics in trials
    )
    return _build_report(
        df, records, f"num_trees int, {_METRICS_SCHEMA}, is_last boolean"
    )


def eliminate_features(
    df: DataFrame, spec: FeatureSpec, fits: int, drop: int
) -> DataFrame:
    """Run ``fits`` rounds of recursive feature elimination.

    Each fit excludes the ``drop`` least important slots of the previous one. Returns one row per
    fit and active slot. All forests are validated on the same rows, in one pass.
    """
    if (fits - 1) * drop >= len(spec.features):
        raise ValueError("no feature would be left for the last fit")
    holdout = Holdout(materialize(df), spec)
    slots = list(range(len(spec.features)))
    forests, rankings = [], []
    for _ in range(fits):
        forest = holdout.fit(slots=slots)
        ranking = forest.importances(slots) if forest else dict.fromkeys(slots, 0.0)
        forests.append(forest)
        rankings.append(ranking)
        slots = sorted(list(ranking)[: len(slots) - drop])

    records = (
        {
            "round_no": round_no,
            "slot": slot,
            "importance": importance,
            "rmse": metrics.rmse,
        }
        for round_no, (ranking, metrics) in enumerate(
            zip(rankings, holdout.compare(forests)), start=1
        )
        for slot, importance in ranking.items()
    )
    return _build_report(
        df, records, "round_no int, slot int, importance double, rmse double"
    )


def promote_if_better(
    df: DataFrame, spec: FeatureSpec, saved_model: FullModel, serving_dir: str
) -> DataFrame:
    """Train a new model, compare it with ``saved_model`` and save the better to ``serving_dir``.

    RMSE is computed on the validation rows that both models can score. A tie keeps the saved model.
    """
    holdout = Holdout(df, spec)
    candidates = {"saved": saved_model}
    scored_rows, rmse_by_model = 0, {"saved": None, "new": None}
    if forest := holdout.fit():
        candidates["new"] = holdout.model(forest)
        for metrics in compare_models(filter_split(df, VALID), candidates).collect():
            scored_rows, rmse_by_model[metrics.model] = (
                metrics.common_rows,
                metrics.rmse,
            )

    best_name = (
        "new"
        if scored_rows and rmse_by_model["new"] < rmse_by_model["saved"]
        else "saved"
    )
    log.info(
        "RMSE saved %s, new %s: keeping the %s model",
        rmse_by_model["saved"],
        rmse_by_model["new"],
        best_name,
    )
    save_model(df.sparkSession, candidates[best_name], serving_dir)
    return create_local_df(
        df.sparkSession,
        [
            (
                name,
                scored_rows,
                rmse_by_model["saved"],
                rmse_by_model[name],
                name == best_name,
            )
            for name in rmse_by_model
        ],
        "contender string, scored_rows long, saved_rmse double, rmse double, kept boolean",
    )
