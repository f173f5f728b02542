"""Pipelines that encode the columns of a feature specification into ``features``."""

from collections.abc import Iterator, Mapping

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from tabforest.errors import ModelError
from tabforest.functions.validity import all_present
from tabforest.operators.stages import CodeBookEncoder, ColumnDropper, FeatureAssembler
from tabforest.operators.vocabulary import (
    CategoryIndexer,
    IndexerModel,
    InlineIndexerModel,
    code_table,
    index_column,
)
from tabforest.spec import CodeBook, FeatureSpec


def _encoded_column_names(spec: FeatureSpec) -> dict[str, str]:
    code_cols = {name: f"{name}_code" for name in spec.code_books}
    return code_cols | {name: index_column(name) for name in spec.indexed}


def build_code_book_stages(spec: FeatureSpec) -> list[CodeBookEncoder]:
    """Build one encoder per code book, each adding ``<column>_code``."""
    outputs = _encoded_column_names(spec)
    return [
        CodeBookEncoder(codes, name, outputs[name])
        for name, codes in spec.code_books.items()
    ]


def build_assembler_stage(spec: FeatureSpec, on_invalid: str) -> FeatureAssembler:
    """Build the stage that assembles the numeric, encoded and indexed columns in slot order."""
    encoded_cols = _encoded_column_names(spec)
    input_cols = [encoded_cols.get(name, name) for name in spec.features]
    return FeatureAssembler(input_cols, handleInvalid=on_invalid)


def _build_encoder_stages(
    spec: FeatureSpec, indexer, on_invalid: str, drop_inputs: bool
) -> list:
    cols_to_drop = list(_encoded_column_names(spec).values())
    if drop_inputs:
        cols_to_drop += [*spec.features, *spec.dropped]
    return [
        *build_code_book_stages(spec),
        *([indexer] if spec.indexed else []),
        build_assembler_stage(spec, on_invalid),
        ColumnDropper(cols_to_drop),
    ]


def feature_pipeline(
    spec: FeatureSpec, on_invalid: str = "error", drop_inputs: bool = True
) -> Pipeline:
    """Build the unfitted pipeline: apply code books, index, assemble and drop unneeded columns.

    A row with a missing or unknown value fails the job (``error``), is dropped (``skip``) or gets
    null features (``null``). If ``drop_inputs`` is false, all input columns are retained.
    """
    indexer = CategoryIndexer(spec.indexed, on_invalid)
    return Pipeline(
        stages=_build_encoder_stages(spec, indexer, on_invalid, drop_inputs)
    )


def restore_encoders(
    spec: FeatureSpec, codes: Mapping[str, CodeBook], indexer: IndexerModel
) -> PipelineModel:
    """Rebuild the fitted pipeline from stored code books and vocabularies, without refitting."""
    code_books = {name: codes[name] for name in spec.code_books}
    stored_spec = FeatureSpec(spec.features, code_books, spec.indexed)
    return PipelineModel(
        _build_encoder_stages(stored_spec, indexer, "null", drop_inputs=False)
    )


def flatten_stages(stage: Transformer) -> Iterator[Transformer]:
    """Yield the stages of a fitted pipeline in order, flattening nested pipelines."""
    if isinstance(stage, PipelineModel):
        for child in stage.stages:
            yield from flatten_stages(child)
    else:
        yield stage


class FeatureEncoding:
    """The stages of a fitted pipeline that precede the assembler, which is all that trees need.

    Attributes:
        slots: The name of the numeric column for each slot in the output of :meth:`apply`.
        spec: The source features of those columns, in the same order.
    """

    def __init__(self, encoders: PipelineModel) -> None:
        stages = list(flatten_stages(encoders))
        while stages and isinstance(stages[-1], ColumnDropper):
            stages.pop()
        assembler = stages.pop() if stages else None
        if not isinstance(assembler, FeatureAssembler) or not assembler.isSet(
            assembler.inputCols
        ):
            raise ModelError("the encoders must end by assembling listed columns")
        self._stages = stages
        self._books = [stage for stage in stages if isinstance(stage, CodeBookEncoder)]
        self._indexers = [stage for stage in stages if isinstance(stage, IndexerModel)]
        self.slots: list[str] = assembler.getInputCols()

        code_books = {stage.getInputCol(): stage.getCodes() for stage in self._books}
        indexed_cols = [
            name for stage in self._indexers for name in stage.getInputCols()
        ]
        source_cols = {
            stage.getOutputCol(): stage.getInputCol() for stage in self._books
        }
        source_cols |= {index_column(name): name for name in indexed_cols}
        features = [source_cols.get(name, name) for name in self.slots]
        self.spec = FeatureSpec(
            features,
            {name: codes for name, codes in code_books.items() if name in features},
            [name for name in indexed_cols if name in features],
        )

    def codes(self) -> dict[str, CodeBook]:
        """Return the code books and vocabularies, keyed by column."""
        codes = dict(self.spec.code_books)
        for stage in self._indexers:
            if not isinstance(stage, InlineIndexerModel):
                raise ModelError(
                    "the vocabularies are too large to list; use code_table"
                )
            codes |= stage.getVocabularies()
        return codes

    def code_table(self, spark: SparkSession) -> DataFrame:
        """Return code books and vocabularies of any size as ``col_name, category, code`` rows."""
        codes_df = code_table(spark, self.spec.code_books)
        for stage in self._indexers:
            codes_df = codes_df.union(stage.entries(spark))
        return codes_df

    def slot_of(self, feature: str) -> str:
        """Return the name of a feature's numeric column in the output of :meth:`apply`."""
        return self.slots[self.spec.features.index(feature)]

    def apply(self, df: DataFrame) -> DataFrame:
        """Validate the input schema and add the encoded columns."""
        # Skip validation if there are custom stages: they may derive features the input lacks.
        if len(self._books) + len(self._indexers) == len(self._stages):
            self.spec.check(df.schema)
        return PipelineModel(self._stages).transform(df)

    def scorable(self, df: DataFrame) -> DataFrame:
        """Run :meth:`apply` and keep the rows that have a value in every slot."""
        encoded_df = self.apply(df)
        return encoded_df.filter(all_present(encoded_df.schema, self.slots))
