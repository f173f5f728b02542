"""Codebook lookups for categorical encoding."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted
from tabforest.spec import CodeBook


def encode(column: Column | str, code_book: CodeBook) -> Column:
    """Map a string to its integer code, or to null if it is null or not in the codebook.

    Values match exactly: there is no trimming, case folding or Unicode normalisation.
    """
    # Send the codebook to the JVM as a single literal, which Catalyst constant-folds into a map.
    code_map = F.from_json(F.lit(json.dumps(dict(code_book))), "map<string, int>")
    return F.try_element_at(
        code_map, quoted(column) if isinstance(column, str) else column
    )
