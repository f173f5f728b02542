"""Model catalog stored as three Parquet tables, so any SQL engine can use it for scoring.

``saved_models`` lists the models, ``model_codes`` stores their code books and vocabularies, and
``forest_nodes`` stores their trees. A ``bare`` model has no encodings of its own and references
the ``full`` model whose encodings it was trained with.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.errors import ModelError
from tabforest.operators.encoders import restore_encoders
from tabforest.operators.forest import ForestModel
from tabforest.operators.model import FullModel
from tabforest.operators.ordering import with_position
from tabforest.operators.vocabulary import (
    MAX_INLINE_CATEGORIES,
    IndexerModel,
    InlineIndexerModel,
    TableIndexerModel,
)
from tabforest.presets import STAFF_SPEC
from tabforest.sources import storage
from tabforest.sources.tables import create_local_df, table_path
from tabforest.spec import FeatureSpec
from tabforest.trees import Forest

_SCHEMAS = {
    "saved_models": "model_id long, model_kind string, saved_at timestamp_ntz, codes_model_id long",
    "model_codes": "model_id long, col_name string, category string, code int",
    "forest_nodes": (
        "model_id long, tree_no int, node_no int, split_kind string, slot int, threshold double, "
        "left_codes array<int>, left_no int, right_no int, node_mean double"
    ),
}


class CatalogEntry(NamedTuple):
    """A row of ``saved_models``."""

    model_id: int
    model_kind: str
    saved_at: datetime
    codes_model_id: int


class ModelCatalog:
    """Reads and writes the model tables in a folder. ``spec`` maps feature slots to columns."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeatureSpec = STAFF_SPEC
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.spec = spec
        self._entries: list[CatalogEntry] | None = None

    def exists(self) -> bool:
        """Return whether the folder contains model tables."""
        return storage.exists(self.spark, table_path(self.folder, "saved_models"))

    @property
    def entries(self) -> list[CatalogEntry]:
        """All catalog entries, oldest first. Cached so that a job sees a consistent snapshot."""
        if self._entries is None:
            entries = (
                CatalogEntry(*row) for row in self._table("saved_models").collect()
            )
            self._entries = sorted(entries, key=lambda entry: entry.saved_at)
        return self._entries

    def of_kind(self, kind: str) -> list[CatalogEntry]:
        """Return the entries of the given kind (``full`` or ``bare``), oldest first."""
        return [entry for entry in self.entries if entry.model_kind == kind]

    def newest(self, kind: str = "full", skip: int = 0) -> CatalogEntry:
        """Return the latest entry of the given kind, ignoring the ``skip`` most recent ones."""
        candidates = self.of_kind(kind)
        if skip >= len(candidates):
            raise ModelError(f"{self.folder} has only {len(candidates)} {kind} models")
        return candidates[-1 - skip]

    def current_model(self) -> FullModel:
        """Load the most recently saved full model."""
        return self.load([self.newest()])[0]

    def load(self, entries: Sequence[CatalogEntry]) -> list[FullModel]:
        """Load each entry's forest together with its encoders."""
        encoders = self._encoders({entry.codes_model_id for entry in entries})
        forests = self._forests(entry.model_id for entry in entries)
        return [
            FullModel(encoders[e.codes_model_id], forests[e.model_id]) for e in entries
        ]

    def encoders(self, entry: CatalogEntry) -> PipelineModel:
        """Load a model's encoders without its forest."""
        return self._encoders({entry.codes_model_id})[entry.codes_model_id]

    def forest_model(self, entry: CatalogEntry) -> ForestModel:
        """Load a model's forest without its encoders."""
        return self._forests([entry.model_id])[entry.model_id]

    def add(self, model: FullModel, saved_at: datetime) -> CatalogEntry:
        """Append a full model to the tables, creating them if needed. ``saved_at`` is in UTC.

        Existing tables must be folders, not single files. The ``saved_models`` row is written
        last, so readers never see a partially written model.
        """
        if (
            not isinstance(model, FullModel)
            or model.spec.features != self.spec.features
        ):
            raise ModelError(
                f"the model is no forest on the features of those in {self.folder}"
            )
        model_id = 1
        if storage.exists(self.spark, table_path(self.folder, "forest_nodes")):
            model_id += (
                self._table("forest_nodes").agg(F.max("model_id")).first()[0] or 0
            )
        nodes = [(model_id, *node[:-1]) for node in model.forest.rows()]
        codes_df = model.coding.code_table(self.spark).selectExpr(
            f"{model_id}L AS model_id", "*"
        )
        for name, id_col, df in (
            (
                "forest_nodes",
                "node_id",
                create_local_df(self.spark, nodes, _SCHEMAS["forest_nodes"]),
            ),
            ("model_codes", "entry_id", codes_df),
        ):
            numbered_df, _ = with_position(df, df.columns[1:3])
            id_expr = f"{model_id << 32}L + position AS {id_col}"
            self._append(name, numbered_df.selectExpr(id_expr, *df.columns))
        entry = CatalogEntry(model_id, "full", saved_at, model_id)
        self._append(
            "saved_models",
            create_local_df(self.spark, [entry], _SCHEMAS["saved_models"]),
        )
        self._entries = None
        return entry

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.parquet(table_path(self.folder, name), mode="append")

    def _encoders(self, model_ids: set[int]) -> dict[int, PipelineModel]:
        """Load encoders by model ID. Small vocabularies are inlined; large ones use a join."""
        codes_df = self._of_models("model_codes", model_ids)
        num_code_book_entries = sum(map(len, self.spec.code_books.values()))
        limit = MAX_INLINE_CATEGORIES + len(model_ids) * num_code_book_entries
        # Inline lookups scan entries in order, and the most frequent values have the lowest codes.
        rows = codes_df.orderBy("code").limit(limit + 1).collect()
        if exceeds_limit := len(rows) > limit:
            rows = codes_df.filter(
                codes_df.col_name.isin(list(self.spec.code_books))
            ).collect()
        codes = {
            model_id: {name: {} for name in self.spec.text_features}
            for model_id in model_ids
        }
        for model_id, name, category, code in rows:
            codes[model_id][name][category] = code

        def build_indexer(model_id: int) -> IndexerModel:
            if not exceeds_limit:
                vocabularies = {
                    name: codes[model_id][name] for name in self.spec.indexed
                }
                return InlineIndexerModel(vocabularies, "null")
            model_codes_df = codes_df.filter(codes_df.model_id == model_id)
            lookup_df = model_codes_df.selectExpr(
                "col_name", "category", "code AS category_index"
            )
            return TableIndexerModel.of(lookup_df, self.spec.indexed, "null")

        return {
            i: restore_encoders(self.spec, codes[i], build_indexer(i))
            for i in model_ids
        }

    def _forests(self, model_ids: Iterable[int]) -> dict[int, ForestModel]:
        """Load forests by model ID.

        Collecting is safe: the node count is bounded by tree count and depth, not by data size.
        """
        nodes = {model_id: [] for model_id in model_ids}
        for model_id, *node in self._of_models("forest_nodes", nodes).collect():
            nodes[model_id].append(node)
        if missing := [model_id for model_id, rows in nodes.items() if not rows]:
            raise ModelError(f"{self.folder} has no trees for the models {missing}")
        return {
            model_id: ForestModel(Forest.from_rows(rows))
            for model_id, rows in nodes.items()
        }

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )

    def _of_models(self, name: str, model_ids: Iterable[int]) -> DataFrame:
        return self._table(name).filter(F.col("model_id").isin(list(model_ids)))
