"""Parse request payloads: standard JSON arrays of positional rows like ``[[41, "Sales"], ...]``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforest.functions.sql_text import quoted, text_literal
from tabforest.sources.row_batches import parse_text_rows

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser returns the same string for 41 and "41", so every JSON string is prefixed with a
# marker before parsing. This stops quoted numbers from being cast; string columns strip the marker.
_STRING_MARKER = "s"
_STRING_TAIL_PATTERN = r'([^"\\]*+(?:\\.[^"\\]*+)*+"?)'


def parse_payloads(
    requests_df: DataFrame, schema: StructType, column: str = "payload"
) -> DataFrame:
    """Replace the payload column with the parsed ``rows`` column described in :mod:`row_batches`.

    A payload is empty if it is null, blank or an empty array, and unreadable if it is not a
    standard JSON array. Integer columns accept null or an unquoted integer within range. String
    columns accept any value. Non-string values are re-serialized as JSON, so their original
    formatting is lost: ``1.50`` becomes ``1.5``, and ``1e2`` becomes ``100.0``.
    """
    payload = F.col(quoted(column))
    normalized = F.when(payload.rlike(r"[^ \t\r\n]"), payload).otherwise("[]")
    marked = F.regexp_replace(
        normalized, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1'
    )
    # The parser ignores anything after the first value. To detect trailing content, wrap the
    # payload in an array ending with a sentinel: an unmarked string, which no payload can contain.
    wrapped_df = requests_df.withColumn(
        column, F.concat(F.lit("["), marked, F.lit(',[["end"]]]'))
    )

    parsed_df = wrapped_df.withColumn(
        column,
        F.coalesce(
            F.from_json(payload, "array<array<array<string>>>", _STRICT_JSON_OPTIONS),
            _parse_row_by_row(payload),
        ),
    )
    has_sentinel = f"get({quoted(column)}, 1) = array(array('end'))"
    batches_df = parsed_df.withColumn(
        column, F.expr(f"IF({has_sentinel}, {quoted(column)}[0], NULL)")
    )
    return parse_text_rows(batches_df, column, schema, _strip_string_marker)


def _parse_row_by_row(wrapped_payload: Column) -> Column:
    """Parse rows individually, as a slower fallback that turns non-array elements into null."""

    def parse_row(row: Column) -> Column:
        return F.when(row.startswith("["), F.from_json(row, "array<string>"))

    batches = F.from_json(wrapped_payload, "array<array<string>>", _STRICT_JSON_OPTIONS)
    return F.transform(batches, lambda rows: F.transform(rows, parse_row))


def _strip_string_marker(value: str) -> str:
    nested_string_pattern = text_literal(f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}')
    return (
        f"IF(startswith({value}, '{_STRING_MARKER}'), substr({value}, 2), "
        f"regexp_replace({value}, {nested_string_pattern}, '\"$1'))"
    )
