"""Category vocabularies that index each column's values from 0 by descending frequency.

Ties are broken by code point. Nulls are excluded, and the empty string is a valid category.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabforest.functions.codes import encode
from tabforest.functions.sql_text import quoted
from tabforest.operators.ordering import with_position
from tabforest.operators.stages import Stage, one_of, stage_param
from tabforest.sources.scratch import materialize
from tabforest.sources.tables import create_local_df
from tabforest.spec import CodeBook

# Vocabularies with more entries than this across all columns are stored in a table.
MAX_INLINE_CATEGORIES = 2_000
_FREQUENT_CATEGORIES = 200


def index_column(name: str) -> str:
    """Return the name of the index column for a string column."""
    return f"{name}_idx"


def code_table(spark: SparkSession, codes: Mapping[str, CodeBook]) -> DataFrame:
    """Convert in-memory category codes to a ``col_name, category, code`` DataFrame."""
    entries = (
        (name, *entry)
        for name, code_book in codes.items()
        for entry in code_book.items()
    )
    return create_local_df(spark, entries, "col_name string, category string, code int")


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of all ``columns`` in one pass: ``col_name, category, row_count``."""
    value_map = F.create_map(
        *(arg for name in columns for arg in (F.lit(name), quoted(name)))
    )
    return (
        df.select(F.explode(value_map).alias("col_name", "category"))
        .filter("category IS NOT NULL")
        .groupBy("col_name", "category")
        .agg(F.count("*").alias("row_count"))
    )


def index_categories(counts_df: DataFrame) -> DataFrame:
    """Add ``category_index`` to the output of :func:`category_counts`, at any cardinality."""
    counts_df = materialize(counts_df)
    if counts_df.count() <= MAX_INLINE_CATEGORIES:
        frequency_window = Window.partitionBy("col_name").orderBy(
            F.desc("row_count"), "category"
        )
        return counts_df.withColumn(
            "category_index", F.row_number().over(frequency_window) - 1
        )
    ranked_df, _ = with_position(
        counts_df, ["col_name", F.desc("row_count"), "category"]
    )
    offsets_df = ranked_df.groupBy("col_name").agg(F.min("position").alias("start"))
    # Safe to broadcast: there is only one offset per indexed column.
    return ranked_df.join(F.broadcast(offsets_df), "col_name").selectExpr(
        "col_name",
        "category",
        "row_count",
        "CAST(position - start AS INT) AS category_index",
    )


class _IndexerParams(HasInputCols):
    handleInvalid = stage_param(
        "handleInvalid",
        "what a null or unseen value leads to",
        one_of("error", "keep", "skip", "null"),
    )


class CategoryIndexer(Stage, Estimator, _IndexerParams):
    """Fits vocabularies for string columns. The fitted model adds ``<column>_idx`` for each.

    ``handleInvalid`` controls how null or unseen values are handled: fail the job (``error``),
    assign the next unused index (``keep``), drop the row (``skip``) or return null (``null``).

    Small vocabularies are inlined as lookup expressions. Above ``maxInline`` entries, the model
    keeps them in a lookup table and joins to it instead of collecting them to the driver.
    """

    maxInline = stage_param(
        "maxInline", "the most entries that a model holds in memory", int
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        handleInvalid: str = "error",
        maxInline: int = MAX_INLINE_CATEGORIES,
    ) -> None:
        super().__init__(
            inputCols=inputCols, handleInvalid=handleInvalid, maxInline=maxInline
        )

    def _fit(self, dataset: DataFrame) -> IndexerModel:
        columns = self.getInputCols()
        on_invalid = self.getOrDefault(self.handleInvalid)
        limit = self.getOrDefault(self.maxInline)
        counts_df = category_counts(dataset, columns)
        top_counts = (
            counts_df.orderBy(F.desc("row_count"), "category")
            .limit(limit + 1)
            .collect()
        )
        if len(top_counts) > limit:
            return TableIndexerModel.of(
                index_categories(counts_df), columns, on_invalid
            )
        vocabularies: dict[str, dict[str, int]] = {name: {} for name in columns}
        for name, category, _ in top_counts:
            vocabularies[name][category] = len(vocabularies[name])
        return InlineIndexerModel(vocabularies, on_invalid)


class IndexerModel(Model, _IndexerParams):
    """Adds ``<column>_idx`` for each string column, with ML metadata marking it as categorical."""

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the vocabularies as a ``col_name, category, code`` DataFrame."""
        raise NotImplementedError

    def _size(self, name: str) -> int:
        raise NotImplementedError

    def _look_up(self, dataset: DataFrame, name: str) -> tuple[DataFrame, Column]:
        """Return the dataset after any lookup join, and ``name``'s index (null if unmatched)."""
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = {}
        for name in self.getInputCols():
            dataset, index = self._look_up(dataset, name)
            size = self._size(name)
            match self.getOrDefault(self.handleInvalid):
                case "skip":
                    dataset = dataset.filter(index.isNotNull())
                case "keep":
                    index = F.coalesce(index, F.lit(size))
                    size = size + 1
                case "error":
                    message = F.format_string(
                        "no index for %s in %s", quoted(name), F.lit(name)
                    )
                    index = F.coalesce(index, F.raise_error(message))
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
            output_col = index_column(name)
            output_cols[output_col] = index.cast("double").alias(
                output_col, metadata=metadata
            )
        return dataset.withColumns(output_cols)


class InlineIndexerModel(Stage, IndexerModel):
    """Applies small vocabularies without a shuffle."""

    vocabularies = stage_param(
        "vocabularies", "per column, the index of each value", dict
    )

    def __init__(
        self,
        vocabularies: Mapping[str, CodeBook] | None = None,
        handleInvalid: str = "error",
    ) -> None:
        vocabularies = vocabularies or {}
        super().__init__(
            vocabularies=vocabularies,
            inputCols=list(vocabularies),
            handleInvalid=handleInvalid,
        )

    def getVocabularies(self) -> dict[str, CodeBook]:
        """Return the category-to-index mapping for each column."""
        return self.getOrDefault(self.vocabularies)

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the vocabularies as a ``col_name, category, code`` DataFrame."""
        return code_table(spark, self.getVocabularies())

    def _size(self, name: str) -> int:
        return max(self.getVocabularies()[name].values(), default=-1) + 1

    def _look_up(self, dataset: DataFrame, name: str) -> tuple[DataFrame, Column]:
        return dataset, encode(name, self.getVocabularies()[name])


class TableIndexerModel(Stage, IndexerModel):
    """Applies vocabularies of any size by joining to a lookup table.

    To avoid skew, each column's most frequent values are looked up inline. Rows with those values
    or a null use their partition ID as the join key, which spreads hot keys across tasks.
    """

    sizes = stage_param("sizes", "per column, the number of values", dict)
    table: DataFrame
    _leading: list[Row] | None = None

    @classmethod
    def of(
        cls, table: DataFrame, columns: Sequence[str], on_invalid: str
    ) -> TableIndexerModel:
        """Create a model from the output of :func:`index_categories`."""
        sizes = dict.fromkeys(columns, 0) | dict(
            table.groupBy("col_name").count().collect()
        )
        model = cls(inputCols=columns, handleInvalid=on_invalid, sizes=sizes)
        model.table = table
        return model

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return the vocabularies as a ``col_name, category, code`` DataFrame."""
        entries_df = self.table.filter(F.col("col_name").isin(self.getInputCols()))
        return entries_df.selectExpr("col_name", "category", "category_index AS code")

    def _frequent(self, name: str) -> CodeBook:
        if self._leading is None:
            entries_df = self.entries(self.table.sparkSession)
            self._leading = entries_df.filter(
                entries_df.code < _FREQUENT_CATEGORIES
            ).collect()
        entries = sorted(
            (code, value) for column, value, code in self._leading if column == name
        )
        return {value: code for code, value in entries}

    def _size(self, name: str) -> int:
        return self.getOrDefault(self.sizes)[name]

    def _look_up(self, dataset: DataFrame, name: str) -> tuple[DataFrame, Column]:
        output_col = index_column(name)
        value = F.col(quoted(name))
        lookup_df = self.table.filter(F.col("col_name") == name).selectExpr(
            "concat('=', category) AS _category",
            f"category_index AS {quoted(output_col)}",
        )
        inline_index = encode(name, self._frequent(name))
        rare_key = F.when(inline_index.isNull(), F.concat(F.lit("="), value))
        keyed_df = dataset.withColumn(
            "_key", F.coalesce(rare_key, F.spark_partition_id().cast("string"))
        )
        joined_df = keyed_df.drop(output_col).join(
            lookup_df, F.expr("_key = _category"), "left"
        )
        return joined_df.drop("_key", "_category"), F.coalesce(
            F.col(quoted(output_col)), inline_index
        )

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the vocabulary table along with the params."""
        return _TableWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader for models saved with :meth:`write`."""
        return _TableReader(cls)


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/data")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> TableIndexerModel:
        model = super().load(path)
        model.table = self.sparkSession.read.parquet(f"{path}/data")
        return model
