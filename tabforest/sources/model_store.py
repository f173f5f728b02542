"""Save and load stages, pipelines, standalone forests and full models.

A model folder is a :class:`VersionedFolder`, so a save replaces the previous model atomically and
an interrupted save leaves it active. Each version contains ``model.json``, which lists every
stage's class and parameters, and a subfolder for each stage that has its own data files.
"""

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.param import Params
from pyspark.ml.pipeline import PipelineSharedReadWrite
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from tabforest.errors import ModelError
from tabforest.operators.forest import ForestModel, read_mllib_forest
from tabforest.operators.model import FullModel
from tabforest.operators.stages import Stage
from tabforest.sources import storage
from tabforest.sources.versions import Version, VersionedFolder

# MLlib stages allowed in a saved pipeline, in addition to registered stages.
_MLLIB_STAGES = (
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    RandomForestRegressor,
    RandomForestRegressionModel,
)


def save_model(spark: SparkSession, model: Params, path: str) -> Version:
    """Save a fitted or unfitted stage or pipeline as the current version at ``path``.

    Of the versions that a single run saves there, the latest three are retained.
    """
    folder = VersionedFolder(spark, path, keep=3)
    with folder.new_version() as version:
        root = folder.path_of(version)
        manifest = _serialize_stage(spark, model, f"{root}/stage")
        storage.write_text(spark, f"{root}/model.json", json.dumps(manifest))
    return version


def load_model(
    spark: SparkSession, path: str, version: Version | None = None
) -> Params:
    """Load a saved model as its original type, using the latest version by default.

    The files contain only data: an unregistered class raises :class:`ModelError` instead of being
    imported. Folders written by a stage's or pipeline's own ``save`` are also supported; a
    standalone MLlib forest saved that way loads as a :class:`ForestModel` without encoders.
    """
    folder = VersionedFolder(spark, path)
    if version := version or folder.current():
        root = folder.path_of(version)
        manifest = json.loads(storage.read_text(spark, f"{root}/model.json"))
        return _deserialize_stage(spark, manifest, f"{root}/stage")
    if storage.exists(spark, f"{folder.path}/metadata"):
        if _read_stage_metadata(spark, folder.path)[0] is RandomForestRegressionModel:
            return ForestModel(read_mllib_forest(spark, folder.path))
        return _load_spark_ml_stage(spark, folder.path)
    raise ModelError(f"there is no complete model in {path}")


def _qualified_name(cls: type) -> str:
    return f"{cls.__module__}.{cls.__name__}"


def _resolve_stage_class(class_name: str) -> type:
    builtin_classes = {
        _qualified_name(cls): cls
        for cls in (Pipeline, PipelineModel, FullModel, *_MLLIB_STAGES)
    }
    if cls := builtin_classes.get(class_name) or Stage.registered.get(class_name):
        return cls
    raise ModelError(
        f"{class_name} is not a known kind of stage; user stages must derive from Stage"
    )


def _has_custom_writer(cls: type) -> bool:
    return cls.write is not Stage.write


def _serialize_stage(spark: SparkSession, stage: Params, data_path: str) -> dict:
    class_name = _qualified_name(type(stage))
    cls = _resolve_stage_class(class_name)
    if isinstance(stage, (Pipeline, PipelineModel)):
        children = stage.getStages() if isinstance(stage, Pipeline) else stage.stages
        stages = [
            _serialize_stage(spark, child, f"{data_path}_{i}")
            for i, child in enumerate(children)
        ]
        return {"kind": class_name, "stages": stages}
    if _has_custom_writer(cls):
        stage.write().session(spark).save(data_path)
        return {"kind": class_name}
    params = {
        param.name: stage.getOrDefault(param)
        for param in stage.params
        if stage.isSet(param)
    }
    return {"kind": class_name, "params": params}


def _deserialize_stage(spark: SparkSession, manifest: dict, data_path: str) -> Params:
    cls = _resolve_stage_class(manifest["kind"])
    if issubclass(cls, (Pipeline, PipelineModel)):
        children = enumerate(manifest["stages"])
        stages = [
            _deserialize_stage(spark, child, f"{data_path}_{i}")
            for i, child in children
        ]
        return _build_pipeline(cls, stages)
    if _has_custom_writer(cls):
        return _load_spark_ml_stage(spark, data_path)
    return cls().setParams(**manifest["params"])


def _build_pipeline(cls: type, stages: list[Params]) -> Params:
    return FullModel(*stages) if cls is FullModel else cls(stages=stages)


def _read_stage_metadata(spark: SparkSession, path: str) -> tuple[type, dict]:
    """Read Spark ML metadata and return the resolved stage class and its saved parameters."""
    metadata = DefaultParamsReader.loadMetadata(path, spark)
    class_name = metadata["class"].replace("org.apache.spark", "pyspark")
    class_name = class_name.replace(
        "pyspark.ml.Pipeline", "pyspark.ml.pipeline.Pipeline"
    )
    return _resolve_stage_class(class_name), metadata["paramMap"]


def _load_spark_ml_stage(spark: SparkSession, path: str) -> Params:
    """Load a stage or pipeline saved in Spark ML's native format.

    Spark's readers instantiate any class named in the metadata, so each class is validated first.
    """
    cls, params = _read_stage_metadata(spark, path)
    if not issubclass(cls, (Pipeline, PipelineModel)):
        return cls.read().session(spark).load(path)
    uids = params["stageUids"]
    folders = (
        PipelineSharedReadWrite.getStagePath(uid, i, len(uids), f"{path}/stages")
        for i, uid in enumerate(uids)
    )
    return _build_pipeline(
        cls, [_load_spark_ml_stage(spark, folder) for folder in folders]
    )
