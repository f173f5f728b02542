"""Spark ML transformers that drop, encode and assemble columns without fitting.

They emit only native expressions, so a pipeline of them needs no shuffle or Python worker and
works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforest.functions.codes import encode
from tabforest.functions.sql_text import quoted
from tabforest.functions.validity import all_present
from tabforest.functions.vectors import to_double_array
from tabforest.operators.projections import isolate_codegen
from tabforest.spec import CodeBook

# A longer vector would not fit into one compiled method together with the scan that feeds it.
_MAX_FUSED_SLOTS = 16


def stage_param(name: str, doc: str, converter=None) -> Param:
    """Declare a parameter in the body of a stage class."""
    return Param(Params._dummy(), name, doc, converter)


def one_of(*choices: str):
    """Return a parameter converter that accepts only ``choices``."""

    def convert(value: str) -> str:
        if value not in choices:
            raise ValueError(f"expected one of {choices}, not {value!r}")
        return value

    return convert


class Stage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for built-in and custom stages that can be saved, alone or in a pipeline.

    A stage keeps its state in JSON-serializable parameters and can be constructed without
    arguments. Defining a subclass registers it, and ``load_model`` restores only registered
    stages, so a saved file cannot trigger arbitrary imports or code execution.
    """

    registered: ClassVar[dict[str, type[Stage]]] = {}

    def __init_subclass__(cls, **kwargs) -> None:
        super().__init_subclass__(**kwargs)
        Stage.registered[f"{cls.__module__}.{cls.__name__}"] = cls

    def __init__(self, **params) -> None:
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params) -> Self:
        """Set parameters by name. ``None`` leaves a parameter unchanged."""
        return self._set(
            **{name: value for name, value in params.items() if value is not None}
        )


class ColumnDropper(Stage, Transformer):
    """Drops columns by case-insensitive name, ignoring names that match no column."""

    columns = stage_param(
        "columns", "names of the columns to drop", TypeConverters.toListString
    )

    def __init__(self, columns: Sequence[str] = ()) -> None:
        super().__init__(columns=columns)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols_to_drop = {name.lower() for name in self.getOrDefault(self.columns)}
        return dataset.drop(
            *(name for name in dataset.columns if name.lower() in cols_to_drop)
        )


class CodeBookEncoder(Stage, Transformer, HasInputCol, HasOutputCol):
    """Encodes a string column with a fixed code book; null and unknown values map to null.

    Without ``outputCol`` the column is encoded in place and keeps its position.
    """

    codes = stage_param("codes", "the integer code of each text value", dict)

    def __init__(
        self,
        codes: CodeBook | None = None,
        inputCol: str | None = None,
        outputCol: str | None = None,
    ) -> None:
        super().__init__(codes=codes, inputCol=inputCol, outputCol=outputCol)

    def getCodes(self) -> dict[str, int]:
        """Return a copy of the code book."""
        return dict(self.getOrDefault(self.codes))

    def setCodes(self, codes: CodeBook) -> Self:
        """Replace the code book for this stage only."""
        return self.setParams(codes=codes)

    def getOutputCol(self) -> str:
        """Return the output column name, defaulting to the input column."""
        return (
            super().getOutputCol() if self.isSet(self.outputCol) else self.getInputCol()
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), encode(self.getInputCol(), self.getCodes())
        )


class FeatureAssembler(Stage, Transformer, HasInputCols, HasOutputCol):
    """Packs numeric columns into an ``array<double>``, which Catalyst can see into.

    It packs ``inputCols`` in the order listed or, without them, every column but ``excludeCols``
    in table order. A row with a null or NaN fails the job (``error``), is left out (``skip``) or
    gets no vector (``null``), as ``handleInvalid`` says. See :func:`as_ml_vector` for MLlib's type.
    """

    excludeCols = stage_param(
        "excludeCols", "columns not to pack", TypeConverters.toListString
    )
    handleInvalid = stage_param(
        "handleInvalid", "what a null or NaN leads to", one_of("error", "skip", "null")
    )

    def __init__(
        self,
        inputCols: Sequence[str] | None = None,
        excludeCols: Sequence[str] = (),
        outputCol: str = "features",
        handleInvalid: str = "error",
    ) -> None:
        super().__init__(
            inputCols=inputCols,
            excludeCols=excludeCols,
            outputCol=outputCol,
            handleInvalid=handleInvalid,
        )

    def _packed_columns(self, schema: StructType) -> list[str]:
        if self.isSet(self.inputCols):
            return self.getInputCols()
        excluded = {name.lower() for name in self.getOrDefault(self.excludeCols)}
        return [name for name in schema.names if name.lower() not in excluded]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        schema = dataset.schema
        input_cols = self._packed_columns(schema)
        is_valid = all_present(schema, input_cols)
        vector = to_double_array(input_cols)
        match self.getOrDefault(self.handleInvalid):
            case "skip":
                dataset = dataset.filter(is_valid)
            case "null":
                vector = F.when(is_valid, vector)
            case "error":
                error = F.raise_error(
                    "cannot assemble a row with a null or NaN feature"
                )
                vector = F.when(is_valid, vector).otherwise(error)
        if len(input_cols) > _MAX_FUSED_SLOTS:
            vector = isolate_codegen(vector)
        output = self.getOutputCol()
        return dataset.withColumn(
            output, vector.alias(output, metadata=_slot_metadata(schema, input_cols))
        )


def _slot_metadata(schema: StructType, input_cols: Sequence[str]) -> dict:
    """Build the MLlib slot metadata that trees use to tell categorical from numeric features."""
    attributes = {
        field.name.lower(): field.metadata.get("ml_attr", {}) for field in schema
    }
    attributes_by_type: dict[str, list[dict]] = {}
    for slot, name in enumerate(input_cols):
        attribute = {**attributes.get(name.lower(), {}), "idx": slot, "name": name}
        attributes_by_type.setdefault(attribute.pop("type", "numeric"), []).append(
            attribute
        )
    return {"ml_attr": {"attrs": attributes_by_type, "num_attrs": len(input_cols)}}


def as_ml_vector(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Convert an assembled array to the vector type that MLlib estimators expect."""
    metadata = df.schema[features_col].metadata
    vector = array_to_vector(F.col(quoted(features_col)))
    return df.withColumn(features_col, vector.alias(features_col, metadata=metadata))
