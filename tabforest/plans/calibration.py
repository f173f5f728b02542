"""Calibrate model scores to probabilities using isotonic regression on labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.errors import ModelError
from tabforest.sources.scratch import materialize, short_lived_scratch
from tabforest.sources.tables import StoredTable, create_local_df

_COLUMNS = "model_id long, scores array<double>, chances array<double>"


@dataclass(frozen=True)
class CalibrationCurve:
    """A piecewise linear calibration curve that is constant beyond its endpoints.

    Only the breakpoints are stored. Their number grows roughly with the cube root of the row
    count.
    """

    model_id: int
    scores: list[float]
    chances: list[float]

    @classmethod
    @short_lived_scratch()
    def fit(cls, scored_df: DataFrame, model_id: int) -> CalibrationCurve:
        """Fit a non-decreasing least-squares curve that maps ``prediction`` to ``label``.

        Rows are first aggregated by score, then MLlib pools each score range in a separate task.
        """
        aggs = F.avg("label").alias("label"), F.count("*").alias("rows")
        points_df = materialize(
            scored_df.groupBy(F.col("prediction").alias("score")).agg(*aggs)
        )
        if points_df.isEmpty():
            return cls(model_id, [], [])
        model = IsotonicRegression(featuresCol="score", weightCol="rows").fit(points_df)
        return cls(model_id, model.boundaries.tolist(), model.predictions.tolist())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the curve to ``path``, overwriting any existing curve."""
        row = (self.model_id, self.scores, self.chances)
        StoredTable(spark, path).replace(create_local_df(spark, [row], _COLUMNS))

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_id: int) -> CalibrationCurve:
        """Load the saved curve, raising ``ModelError`` if it does not belong to ``model_id``."""
        curve = cls(*StoredTable(spark, path).read().first())
        if curve.model_id != model_id:
            raise ModelError(
                f"{path} holds the curve of model {curve.model_id}, not {model_id}"
            )
        return curve

    def chance(self, score: Column) -> Column:
        """Return the calibrated probability, or null if the score is null or the curve is empty."""
        if not self.scores:
            return F.lit(None).cast("double")
        scores = np.array(self.scores)
        probabilities = np.clip(self.chances, 0, 1)

        @F.arrow_udf("double")
        def interpolate(batch: pa.Array) -> pa.Array:
            values = batch.to_numpy(zero_copy_only=False)
            # Cap at the next breakpoint so rounding errors cannot break monotonicity.
            upper_bounds = probabilities.take(scores.searchsorted(values), mode="clip")
            calibrated = np.minimum(
                np.interp(values, scores, probabilities), upper_bounds
            )
            return pa.array(calibrated, mask=np.isnan(values))

        return interpolate(score)
