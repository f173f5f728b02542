"""Normalization of column names that vary between sources, such as ``BusinessTravel``."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tabforest.errors import SchemaError

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class NameMapping:
    """Maps column names and their aliases to canonical names, ignoring ASCII case.

    Attributes:
        column_of: The canonical name for each lowercased name or alias.
    """

    def __init__(self, column_aliases: Mapping[str, Sequence[str]]) -> None:
        self.column_of: dict[str, str] = {}
        for name, aliases in column_aliases.items():
            for alias in (name, *aliases):
                if (
                    self.column_of.setdefault(alias.translate(_ASCII_LOWER), name)
                    != name
                ):
                    raise ValueError(f"{alias} stands for two columns")

    @classmethod
    def without_underscores(cls, names: Iterable[str]) -> NameMapping:
        """Build a mapping that also accepts each name with its underscores removed."""
        return cls({name: [name.replace("_", "")] for name in names})

    @classmethod
    def from_json(cls, text: str) -> NameMapping:
        """Parse a JSON object that maps each column name to a list of aliases."""
        return cls(json.loads(text))

    def covering(self, names: Sequence[str]) -> dict[str, int]:
        """Map each of ``names`` and its aliases, lowercased, to its index in ``names``."""
        canonical_names = {name.translate(_ASCII_LOWER): name for name in names}
        alias_pairs = (self.column_of | canonical_names).items()
        return {
            alias: names.index(name) for alias, name in alias_pairs if name in names
        }

    def faults(
        self, columns: Iterable[str], names: Sequence[str]
    ) -> tuple[list[str], list[str]]:
        """Return the ``names`` missing from ``columns`` and those duplicated, resolving aliases."""
        positions = self.covering(names)
        matched_positions = [
            positions.get(alias.translate(_ASCII_LOWER)) for alias in columns
        ]
        counts = {name: matched_positions.count(i) for i, name in enumerate(names)}
        missing = [name for name in names if counts[name] == 0]
        return missing, [name for name in names if counts[name] > 1]

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename known aliases to their canonical names in a batch or streaming DataFrame."""
        if duplicates := self.faults(
            df.columns, list(dict.fromkeys(self.column_of.values()))
        )[1]:
            raise SchemaError(f"the table has these columns twice: {duplicates}")
        alias_map = self.column_of
        return df.toDF(
            *(alias_map.get(name.translate(_ASCII_LOWER), name) for name in df.columns)
        )
