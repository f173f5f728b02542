"""Score data with fitted, user-defined pipelines of tabforest or MLlib stages."""

from collections.abc import Iterator

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted
from tabforest.operators.encoders import flatten_stages
from tabforest.operators.forest import (
    FOREST_SETTINGS,
    ForestModel,
    fit_cached,
    adjust_settings_for_categories,
    extract_forest,
)
from tabforest.operators.learners import ScoreClipper
from tabforest.operators.model import FullModel
from tabforest.operators.stages import FeatureAssembler, Stage, stage_param
from tabforest.operators.vocabulary import IndexerModel, index_column
from tabforest.spec import FeatureSpec


class UnseenAsNull(Stage, Transformer):
    """Converts the extra index that MLlib's indexer assigns to null and unseen values to null."""

    sizes = stage_param("sizes", "per index column, the number of known values", dict)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sizes = self.getOrDefault(self.sizes).items()
        return dataset.withColumns(
            {name: F.nullif(quoted(name), F.lit(n)) for name, n in sizes}
        )


def fit_mllib_chain(train_df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit the default forest on valid rows using only MLlib stages, so plain Spark can load it.

    A vocabulary is learned for every text feature, and the pipeline drops rows it cannot score.
    """
    text_cols = list(spec.text_features)
    index_cols = list(map(index_column, text_cols))
    feature_cols = [
        index_column(name) if name in text_cols else name for name in spec.features
    ]
    stages = [
        StringIndexer(inputCols=text_cols, outputCols=index_cols, handleInvalid="skip"),
        VectorAssembler(
            inputCols=feature_cols, outputCol="features", handleInvalid="skip"
        ),
    ]
    encoders = Pipeline(stages=stages).fit(train_df)
    encoded_df = encoders.transform(train_df).select("label", "features")
    forest = RandomForestRegressor(
        **adjust_settings_for_categories(FOREST_SETTINGS, encoded_df)
    )
    return PipelineModel([*encoders.stages, fit_cached(forest, encoded_df)])


def to_scoring_model(
    spark: SparkSession, pipeline: Transformer
) -> FullModel | PipelineModel:
    """Convert a pipeline that assembles features and ends in a forest into a scoring model.

    Nothing is refitted. Predictions match the pipeline's, except that rows it would fail on or skip
    get a null prediction. Models saved by this library's jobs already behave this way and are
    returned unchanged.
    """
    match pipeline:
        case FullModel() | PipelineModel(stages=[*_, ScoreClipper()]):
            return pipeline
    stages = [
        adapted
        for stage in flatten_stages(pipeline)
        for adapted in _make_null_tolerant(spark, stage)
    ]
    *encoders, forest = stages or [pipeline]
    return FullModel(PipelineModel(encoders) if encoders else None, forest)


def _make_null_tolerant(
    spark: SparkSession, stage: Transformer
) -> Iterator[Transformer]:
    match stage:
        case IndexerModel() if stage.getOrDefault(stage.handleInvalid) != "keep":
            yield stage.copy({stage.handleInvalid: "null"})
        case FeatureAssembler():
            yield stage.copy({stage.handleInvalid: "null"})
        case StringIndexerModel() if stage.getHandleInvalid() != "keep":
            is_multi_column = stage.isSet(stage.outputCols)
            output_cols = (
                stage.getOutputCols() if is_multi_column else [stage.getOutputCol()]
            )
            yield stage.copy({stage.handleInvalid: "keep"})
            yield UnseenAsNull(
                sizes=dict(zip(output_cols, map(len, stage.labelsArray)))
            )
        case VectorAssembler():
            input_cols = stage.getInputCols()
            output_col = stage.getOutputCol()
            yield FeatureAssembler(
                input_cols, outputCol=output_col, handleInvalid="null"
            )
        case RandomForestRegressionModel():
            columns = stage.getFeaturesCol(), stage.getPredictionCol()
            yield ForestModel(extract_forest(spark, stage), *columns)
        case _:
            yield stage
