"""Evaluate model predictions against known labels.

Most jobs take the output of :func:`scored_rows` and run a single scan followed by an aggregation
with map-side combining.
"""

from collections.abc import Iterable, Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.functions.metrics import rmse, squared_error
from tabforest.functions.sql_text import double, quoted, text_literal
from tabforest.functions.validity import all_present
from tabforest.operators.model import FullModel
from tabforest.operators.ordering import with_position
from tabforest.operators.parallelism import repartition_if_small
from tabforest.operators.projections import isolate_codegen
from tabforest.operators.tree_outputs import with_predictions


def scored_rows(df: DataFrame, model: FullModel) -> DataFrame:
    """Add ``prediction`` and keep only the labelled rows that the model can score."""
    return model.transform(df.filter("label IS NOT NULL")).filter(
        "prediction IS NOT NULL"
    )


def error_summary(predictions_df: DataFrame) -> DataFrame:
    """Return one row with ``scored_rows``, ``skipped_rows`` and ``rmse``.

    Rows missing a label or a prediction count as skipped.
    """
    scored_count = F.count(squared_error())
    return predictions_df.agg(
        scored_count.alias("scored_rows"),
        (F.count("*") - scored_count).alias("skipped_rows"),
        rmse().alias("rmse"),
    )


def error_by_segment(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute error and bias for each value of each of ``columns`` in a single pass."""
    pairs = ", ".join(
        f"{text_literal(name)}, string({quoted(name)})" for name in columns
    )
    return (
        scored_df.selectExpr(
            f"explode(map({pairs})) AS (col_name, segment)", "label", "prediction"
        )
        .groupBy("col_name", "segment")
        .agg(
            F.count("*").alias("scored_rows"),
            F.avg("label").alias("label_mean"),
            F.avg("prediction").alias("prediction_mean"),
            rmse().alias("rmse"),
        )
    )


def _score_with_models(df: DataFrame, models: Iterable[FullModel]) -> DataFrame:
    """Add ``scorable_<n>`` and ``prediction_<n>`` for each model.

    Predictions are null unless every model can score the row. Each model applies its own feature
    encoding, then all trees are evaluated over the combined columns.
    """
    input_cols = {name.lower() for name in df.columns}
    slot_indices: dict[str, int] = {}
    forests, scorable_cols = {}, {}
    for i, model in enumerate(models):
        slots = model.coding.slots
        aliases = {
            name: f"_{i}_{name}" for name in slots if name.lower() not in input_cols
        }
        encoded = {
            alias: isolate_codegen(F.expr(quoted(name)))
            for name, alias in aliases.items()
        }
        df = model.coding.apply(df).withColumns(encoded)
        slots = [aliases.get(name, name) for name in slots]
        scorable_cols[f"scorable_{i}"] = all_present(df.schema, slots)
        remapped_slots = [
            slot_indices.setdefault(name, len(slot_indices)) for name in slots
        ]
        forests[f"prediction_{i}"] = model.forest.moved(remapped_slots)
    return with_predictions(df.withColumns(scorable_cols), forests, list(slot_indices))


def compare_models(df: DataFrame, models: Mapping[int | str, FullModel]) -> DataFrame:
    """Rank models by RMSE in a single scan, using the labelled rows that all of them can score.

    Returns one row per ``model`` with ``scorable_rows``, ``common_rows``, ``rmse`` and
    ``rmse_rank``.
    """
    scored_df = _score_with_models(
        repartition_if_small(df.filter("label IS NOT NULL")), models.values()
    )
    model_metrics = [
        F.struct(
            F.lit(name).alias("model"),
            F.count_if(f"scorable_{i}").alias("scorable_rows"),
            F.count(f"prediction_{i}").alias("common_rows"),
            rmse(f"prediction_{i}").alias("rmse"),
        )
        for i, name in enumerate(models)
    ]
    better_count_sql = "size(filter(results, other -> other.rmse < rmse))"
    return (
        scored_df.agg(F.array(*model_metrics).alias("results"))
        .select(F.inline("results"), "results")
        .withColumn(
            "rmse_rank", F.expr(f"IF(rmse IS NULL, NULL, 1 + {better_count_sql})")
        )
        .drop("results")
    )


def calibration_by_band(scored_df: DataFrame, num_bands: int = 10) -> DataFrame:
    """Compare the mean score with the observed positive rate in each equal-width score band."""
    band = F.expr(
        f"int(least(floor({num_bands:d} * prediction), {num_bands - 1})) AS band"
    )
    return scored_df.groupBy(band).agg(
        F.count("*").alias("scored_rows"),
        F.expr("count_if(label = 1) AS positives"),
        F.avg("prediction").alias("prediction_mean"),
        F.avg("label").alias("label_mean"),
    )


def gains_curve(scored_df: DataFrame, id_col: str) -> DataFrame:
    """Compute cumulative gains for the top ``pct`` percent of rows by score, from 1 to 100.

    The result has ``reached_rows``, the ``positives`` among them, their ``positive_share`` of all
    positives, and the ``lowest_score`` reached. Ties are broken by the unique ``id_col``.
    """
    projected_df = scored_df.select(quoted(id_col), "label", "prediction")
    ranked_df, row_count = with_position(
        projected_df, [F.desc("prediction"), quoted(id_col)]
    )

    # A row's step is the smallest pct for which row_count * pct / 100 exceeds its position.
    steps_df = ranked_df.groupBy(
        F.expr(f"int(position * 100 DIV {max(row_count, 1)}) + 1 AS step")
    ).agg(
        F.count("*").alias("rows"),
        F.expr("count_if(label = 1) AS positives"),
        F.min("prediction").alias("lowest_score"),
    )
    # A single partition is safe with at most 100 rows. Missing steps are forward-filled.
    running_window = Window.partitionBy(F.lit(0)).orderBy("step")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cum_positives = F.sum("positives").over(running_window)
    curve_df = steps_df.select(
        F.sequence("step", F.lead("step", 1, 101).over(running_window) - 1).alias(
            "pct"
        ),
        F.sum("rows").over(running_window).alias("reached_rows"),
        cum_positives.alias("positives"),
        F.try_divide(cum_positives, F.sum("positives").over(full_window)).alias(
            "positive_share"
        ),
        "lowest_score",
    )
    return curve_df.withColumn("pct", F.explode("pct"))


def compute_roc_auc(scored_df: DataFrame, id_col: str) -> DataFrame:
    """Compute the exact ROC AUC as one row with ``scored_rows``, ``positives`` and ``auc``.

    AUC is the probability that a positive row scores higher than a negative row, with ties counted
    as half. It is derived from the rank sum of the positives to avoid pairwise comparisons, and is
    null unless both classes are present.
    """
    projected_df = scored_df.select(quoted(id_col), "label", "prediction")
    ranked_df, row_count = with_position(projected_df, ["prediction", quoted(id_col)])
    midranks_df = ranked_df.groupBy("prediction").agg(
        F.expr("(min(position) + max(position)) / 2 AS rows_below"),
        F.expr("count_if(label = 1) AS positives"),
    )
    totals_df = midranks_df.selectExpr(
        "coalesce(sum(positives), 0) AS positives",
        "sum(positives * rows_below) AS rows_below",
    )
    mean_negatives_below = "try_divide(rows_below, positives) - (positives - 1) / 2"
    return totals_df.selectExpr(
        f"{row_count}L AS scored_rows",
        "positives",
        f"try_divide({mean_negatives_below}, {row_count}L - positives) AS auc",
    )


def rmse_interval(scored_df: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Approximate a bootstrap confidence interval for the RMSE.

    Returns one row with ``scored_rows``, ``rmse``, ``rmse_low`` and ``rmse_high``.

    Under resampling with replacement, the mean, variance and skewness of the MSE can be derived
    from those of the squared errors. A Cornish-Fisher expansion converts these moments to
    percentiles, so a single pass replaces hundreds of resamples.
    """
    moments_df = scored_df.select(squared_error().alias("error")).selectExpr(
        "count(*) AS scored_rows",
        "avg(error) AS mean",
        "stddev_pop(error) / sqrt(nullif(count(*), 0)) AS spread",
        "coalesce(skewness(error) / sqrt(nullif(count(*), 0)), 0) AS skew",
        "min(error) AS smallest",
        "max(error) AS largest",
    )

    def percentile_sql(z: float) -> str:
        estimate = f"mean + spread * ({double(z)} + skew * {double((z * z - 1) / 6)})"
        return f"sqrt(least(greatest({estimate}, smallest), largest))"

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return moments_df.selectExpr(
        "scored_rows",
        "sqrt(mean) AS rmse",
        f"{percentile_sql(-z)} AS rmse_low",
        f"{percentile_sql(z)} AS rmse_high",
    )
