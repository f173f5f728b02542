"""Random forest scoring for tabular data on Spark: typed ingestion, encoding, training, serving."""

from tabforest.errors import ModelError, NoTrainingRowsError, SchemaError
from tabforest.operators.encoders import feature_pipeline
from tabforest.operators.forest import ForestModel, ForestRegressor
from tabforest.operators.model import FullModel
from tabforest.operators.naming import NameMapping
from tabforest.operators.stages import (
    CodeBookEncoder,
    ColumnDropper,
    FeatureAssembler,
    Stage,
)
from tabforest.operators.vocabulary import CategoryIndexer
from tabforest.plans.features import featurize
from tabforest.plans.scoring import open_model, score_rows
from tabforest.plans.serving import answer
from tabforest.plans.training import train
from tabforest.sources.csv_files import read_csv
from tabforest.sources.model_store import load_model, save_model
from tabforest.sources.row_batches import from_rows
from tabforest.sources.tables import StoredTable
from tabforest.spec import FeatureSpec

__all__ = [
    "CategoryIndexer",
    "CodeBookEncoder",
    "ColumnDropper",
    "FeatureAssembler",
    "FeatureSpec",
    "ForestModel",
    "ForestRegressor",
    "FullModel",
    "ModelError",
    "NameMapping",
    "NoTrainingRowsError",
    "SchemaError",
    "Stage",
    "StoredTable",
    "answer",
    "feature_pipeline",
    "featurize",
    "from_rows",
    "load_model",
    "open_model",
    "read_csv",
    "save_model",
    "score_rows",
    "train",
]
