"""The full model: fitted encoders together with the forest that was trained on their output."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabforest.errors import ModelError
from tabforest.operators.encoders import FeatureEncoding
from tabforest.operators.forest import ForestModel
from tabforest.operators.tree_outputs import with_predictions
from tabforest.spec import CodeBook, FeatureSpec
from tabforest.trees import Forest


class FullModel(PipelineModel):
    """Scores raw rows: ``transform`` adds ``prediction`` to a batch or streaming DataFrame.

    Each row is scored independently. The prediction is null if a feature is missing or a
    categorical value has no code.
    """

    def __init__(
        self, encoders: PipelineModel | None, forest_model: ForestModel
    ) -> None:
        if not isinstance(forest_model, ForestModel):
            raise ModelError(f"expected a forest, not a {type(forest_model).__name__}")
        if not isinstance(encoders, PipelineModel):
            raise ModelError(
                "a bare forest needs the fitted encoders that it was trained with"
            )
        super().__init__([encoders, forest_model])
        self.encoders = encoders
        self.forest_model = forest_model
        self.coding = FeatureEncoding(encoders)

    @property
    def spec(self) -> FeatureSpec:
        """The model's input features, in slot order."""
        return self.coding.spec

    @property
    def codes(self) -> dict[str, CodeBook]:
        """The codes of the categorical features, keyed by column."""
        return self.coding.codes()

    @property
    def forest(self) -> Forest:
        """The trained forest."""
        return self.forest_model.forest

    def transform_in_steps(self, df: DataFrame) -> DataFrame:
        """Add ``features`` with the encoders, then ``prediction`` with the forest model.

        The predictions match those of ``transform``, which is faster as it skips vector assembly.
        """
        return self.forest_model.transform(self.encoders.transform(df))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction_col = self.forest_model.getPredictionCol()
        encoded_df = self.coding.apply(dataset)
        scored_df = with_predictions(
            encoded_df, {prediction_col: self.forest}, self.coding.slots
        )
        return scored_df.drop(*(set(encoded_df.columns) - set(dataset.columns)))
