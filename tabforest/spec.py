"""Declarative specification of how table columns map to feature vectors and labels."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import BooleanType, NumericType, StringType, StructType

from tabforest.errors import SchemaError

CodeBook = Mapping[str, int]


@dataclass(frozen=True)
class FeatureSpec:
    """The role of each column of a table.

    Attributes:
        features: The feature columns, in feature vector order.
        code_books: String features with a fixed ordinal encoding. Trees split them by threshold.
        indexed: String features whose vocabulary is learned. Trees split them by category.
        target: The column to predict. Only required for training and evaluation.
        target_codes: The label for each target value, or ``None`` for a numeric target.
        keys: Columns that identify a row. They are never used as features.
        dropped: Unused input columns.
    """

    features: Sequence[str]
    code_books: Mapping[str, CodeBook] = field(default_factory=dict)
    indexed: Sequence[str] = ()
    target: str | None = None
    target_codes: CodeBook | None = None
    keys: Sequence[str] = ()
    dropped: Sequence[str] = ()

    def __post_init__(self) -> None:
        for name in ("features", "indexed", "keys", "dropped"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        if not self.features:
            raise ValueError("a feature specification needs at least one feature")
        if len(set(self.features)) < len(self.features):
            raise ValueError("a feature is listed twice")
        if undeclared := {*self.code_books, *self.indexed} - set(self.features):
            raise ValueError(
                f"coded columns that are not features: {sorted(undeclared)}"
            )
        if overlap := set(self.code_books) & set(self.indexed):
            raise ValueError(
                f"columns with both a code book and an index: {sorted(overlap)}"
            )
        if invalid := set(self.features) & {*self.keys, *self.dropped, self.target}:
            raise ValueError(
                f"key, target or dropped columns used as features: {sorted(invalid)}"
            )

    @classmethod
    def from_columns(cls, columns: Iterable[str], **roles) -> FeatureSpec:
        """Build a spec whose features are all columns except the keys, target and dropped columns.

        Features follow the order of ``columns``, except that indexed columns come last.
        """
        indexed = roles.get("indexed", ())
        exclude = {
            *indexed,
            *roles.get("keys", ()),
            *roles.get("dropped", ()),
            roles.get("target"),
        }
        return cls(
            [*(name for name in columns if name not in exclude), *indexed], **roles
        )

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        """Parse a spec from a JSON object with this class's attributes."""
        return cls(**json.loads(text))

    def to_json(self) -> str:
        """Serialize the spec to the JSON format read by :meth:`from_json`."""
        return json.dumps(asdict(self), indent=2)

    @property
    def text_features(self) -> tuple[str, ...]:
        """The string features that require encoding, in feature vector order."""
        return tuple(
            name for name in self.features if name in {*self.code_books, *self.indexed}
        )

    def scoring_schema(self, training_schema: StructType) -> StructType:
        """Return the input schema for scoring: the training schema without the target."""
        return StructType(
            [column for column in training_schema if column.name != self.target]
        )

    def check(self, schema: StructType, labelled: bool = False) -> None:
        """Raise :class:`SchemaError` if a required column is missing or has an incompatible type.

        As elsewhere in Spark, column names are case-insensitive.
        """
        types = {column.name.lower(): column.dataType for column in schema}
        required_cols = list(self.features)
        text_cols = set(self.text_features)
        if labelled:
            if self.target is None:
                raise SchemaError("the feature specification declares no target")
            required_cols.append(self.target)
            if self.target_codes is not None:
                text_cols.add(self.target)
        if missing := [name for name in required_cols if name.lower() not in types]:
            raise SchemaError(f"the table lacks declared columns: {missing}")
        for name in required_cols:
            dtype = types[name.lower()]
            if not isinstance(
                dtype, StringType if name in text_cols else (NumericType, BooleanType)
            ):
                expected = "text" if name in text_cols else "numeric"
                raise SchemaError(
                    f"column {name} must be {expected}, not {dtype.simpleString()}"
                )
