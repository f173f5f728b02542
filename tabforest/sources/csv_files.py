"""Read CSV files with headers using an explicit schema.

Lines that are empty or all spaces are skipped, and each file's first remaining line is its header.
Fields map to columns by position, or by name if a mapping is given. An empty, missing or wrongly
typed field becomes null without affecting the rest of the row; extra fields are dropped.

A folder contains either plain files, at any depth, or one ``file_name=<name>`` partition per
export, which may have several part files, each with a header. A plain file is identified by its
path relative to the folder.
"""

import json
import re
import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tabforest.errors import SchemaError
from tabforest.functions.sql_text import quoted
from tabforest.operators.joins import skew_safe_join
from tabforest.operators.naming import NameMapping
from tabforest.operators.projections import isolate_codegen, with_pushdown_barrier
from tabforest.sources import storage
from tabforest.sources.scratch import materialize

BAD_WIDTH, BAD_VALUE = "bad_width", "bad_value"
NOT_BLANK = "trim(line_text) != ''"

_LATIN_1 = "ISO-8859-1"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    check_header: bool = False,
    name_mapping: NameMapping | None = None,
) -> DataFrame:
    """Read CSV files into one row per data line, with ``file_name`` and the ``schema`` columns.

    With ``check_header``, raise :class:`SchemaError` if any header does not match the schema. With
    ``name_mapping``, resolve fields by each file's header instead of by position, and raise
    :class:`SchemaError` unless every column appears in the header exactly once.
    """
    if name_mapping:
        parsed_df, rejected_df = read_csv_by_name(spark, path, schema, name_mapping)
        if examples := rejected_df.orderBy("file_name").take(5):
            raise SchemaError(
                f"headers do not have every column once, as in {examples}"
            )
        return parsed_df
    if check_header:
        validate_headers(spark, path, schema.names)
    return parse_lines(scan_lines(spark.read, path), schema).drop("fault", "line_text")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the full paths (``file``) that :func:`read_csv` would read, without opening them."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files_df.select(F.col("path").alias("file"))


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read non-blank lines as ``file_name``, ``file_path``, ``line_text`` and ``is_header``.

    If ``files`` (paths from :func:`list_files`) is given, read only those. Large files are split
    across tasks. The text source is used because Spark's CSV source drops lines that contain only
    tabs or control characters.
    """

    def mark_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag header rows. A task reads a file's first split in order, so the header is first."""
        seen = {None}
        for batch in batches:
            file_ids = batch["begins"].dictionary_encode(null_encoding="encode")
            is_header = np.zeros(len(batch), bool)
            first_rows = np.unique(file_ids.indices, return_index=True)[1]
            is_header[first_rows] = [
                file not in seen for file in file_ids.dictionary.tolist()
            ]
            seen.update(file_ids.dictionary.tolist())
            yield batch.drop_columns("begins").append_column(
                "is_header", pa.array(is_header)
            )

    paths = (
        path
        if files is None
        else [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
    )
    raw_df = reader.text(paths, recursiveFileLookup=True)
    lines_df = raw_df.selectExpr(
        "_metadata.file_path",
        "make_valid_utf8(value) AS line_text",
        "IF(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), NULL) AS begins",
    )
    marked_df = lines_df.filter(NOT_BLANK).mapInArrow(
        mark_headers, "file_path string, line_text string, is_header boolean"
    )
    return marked_df.select(
        _extract_export_name(storage.qualified_uri(raw_df.sparkSession, path)).alias(
            "file_name"
        ),
        "*",
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the data lines from :func:`scan_lines` by position, keeping ``line_text``.

    ``fault`` is ``bad_width`` for a wrong field count, ``bad_value`` for any other malformed line,
    and null for a valid line.
    """

    def replace_if_non_ascii(text: Column, replacement: Column) -> Column:
        return F.when(F.length(text) == F.octet_length(text), text).otherwise(
            replacement
        )

    def extract_field(column: StructField) -> Column:
        field = F.col("fields")[column.name]
        if isinstance(column.dataType, StringType):
            field = replace_if_non_ascii(
                field, isolate_codegen(F.encode(field, _LATIN_1).cast("string"))
            )
        return field.alias(column.name)

    # Java parses Unicode digits from any script as numbers. Decoding the UTF-8 bytes as Latin-1
    # leaves only the digits 0-9, and string fields can be re-encoded to the original bytes.
    line = F.col("line_text")
    fields = F.from_csv(
        replace_if_non_ascii(line, F.decode(line.cast("binary"), _LATIN_1)),
        f"{schema.toDDL()}, _malformed STRING",
        {"columnNameOfCorruptRecord": "_malformed"},
    )
    error_type = F.when(F.size(split_fields(line)) == len(schema), BAD_VALUE).otherwise(
        BAD_WIDTH
    )
    return with_pushdown_barrier(
        lines_df.filter("NOT is_header"), "fields", fields
    ).select(
        "file_name",
        *map(extract_field, schema),
        "line_text",
        F.when(F.isnotnull("fields._malformed"), error_type).alias("fault"),
    )


def read_csv_by_name(
    spark: SparkSession, path: str, schema: StructType, name_mapping: NameMapping
) -> tuple[DataFrame, DataFrame]:
    """Read CSV files by header name and return the parsed rows and the rejected files.

    A file is rejected unless its header contains every column exactly once. Rejected files are
    reported as ``file_name`` with the ``missing`` and duplicate (``doubled``) column names. Headers
    are normalized as in :func:`build_header_report`, and extra columns are dropped.
    """
    lines_df = scan_lines(spark.read, path)
    files_df = lines_df.groupBy("file_path", "file_name").agg(
        F.expr("max(IF(is_header, line_text, NULL)) AS header"),
        F.count("*").alias("lines"),
    )
    index_by_name = F.from_json(
        F.lit(json.dumps(name_mapping.covering(schema.names))), "map<string, int>"
    )
    header_names = _parse_header_names(F.col("header"))
    column_indices = F.transform(
        header_names, lambda name: F.try_element_at(index_by_name, name)
    )

    def filter_columns_by_count(condition: str) -> Column:
        mask = F.expr(
            f"transform(wanted, (_, no) -> size(filter(header, n -> n = no)) {condition})"
        )
        return F.filter("wanted", lambda _, i: mask[i])

    files_df = materialize(
        files_df.withColumns(
            {"header": column_indices, "wanted": F.lit(schema.names)}
        ).select(
            "file_path",
            "file_name",
            "lines",
            F.expr(
                "transform(wanted, (_, no) -> int(array_position(header, no)) - 1) AS places"
            ),
            filter_columns_by_count("= 0").alias("missing"),
            filter_columns_by_count("> 1").alias("doubled"),
        )
    )
    is_accepted = F.size("missing") + F.size("doubled") == 0

    def build_cast_expr(index: int, column: StructField) -> str:
        value_sql = f"nullif(fields[{index}], '')"
        if isinstance(column.dataType, IntegralType):
            value_sql = f"IF({value_sql} RLIKE '[^-+0-9]', NULL, {value_sql})"
        return f"try_cast({value_sql} AS {column.dataType.simpleString()}) AS {quoted(column.name)}"

    accepted_df = files_df.filter(is_accepted).select("file_path", "lines", "places")
    joined_df = skew_safe_join(
        lines_df.filter("NOT is_header"), accepted_df, "file_path", "lines", row_size=8
    )
    split_df = with_pushdown_barrier(
        joined_df, "line_text", split_fields(F.col("line_text"))
    )
    ordered_fields = F.transform(
        "places", lambda position: _unquote(F.get("line_text", position))
    )
    fields_df = with_pushdown_barrier(split_df, "fields", ordered_fields)
    return (
        fields_df.selectExpr(
            "file_name", *(build_cast_expr(*item) for item in enumerate(schema))
        ),
        files_df.filter(~is_accepted)
        .select("file_name", "missing", "doubled")
        .distinct(),
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping any enclosing quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',("[^"]*"(?=,|\z)|[^,]*)')
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'^"([^"]*)"\z', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _normalize_name(name: Column) -> Column:
    return F.translate(_unquote(name), string.ascii_uppercase, string.ascii_lowercase)


def _parse_header_names(header: Column) -> Column:
    return F.transform(
        split_fields(F.regexp_replace(header, "^\ufeff", "")), _normalize_name
    )


def build_header_report(
    lines_df: DataFrame, names: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compare each file's header with ``names``, position by position.

    ``lines_df`` has ``file_name``, ``line_text`` and the ``order_by`` columns that sort a file's
    lines. The comparison ignores a byte-order mark, ASCII case and enclosing quotes, but not
    whitespace. The result has ``header_fields``, ``first_mismatch`` (1-based), ``header_ok`` and
    ``data_lines``.
    """
    is_not_blank = F.expr(NOT_BLANK)
    files_df = lines_df.groupBy("file_name").agg(
        F.min(F.when(is_not_blank, F.struct(*order_by, "line_text")))[
            "line_text"
        ].alias("header"),
        F.greatest(F.count_if(is_not_blank) - 1, F.lit(0)).alias("data_lines"),
    )
    fields = F.coalesce(_parse_header_names(F.col("header")), F.array())
    matches = F.zip_with(
        fields, F.lit(list(names)), lambda a, b: a.eqNullSafe(_normalize_name(b))
    )
    first_mismatch = F.nullif(F.array_position(matches, False), F.lit(0)).cast("int")
    return files_df.select(
        "file_name",
        F.size(fields).alias("header_fields"),
        first_mismatch.alias("first_mismatch"),
        first_mismatch.isNull().alias("header_ok"),
        "data_lines",
    )


def validate_headers(spark: SparkSession, path: str, names: Sequence[str]) -> None:
    """Raise :class:`SchemaError`, with examples, if any file's header does not match ``names``."""
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )
    report_df = build_header_report(lines_df, names, ["block_start", "line_id"])
    if mismatches := report_df.filter("NOT header_ok").orderBy("file_name").take(5):
        examples = ", ".join(
            f"{row.file_name} (field {row.first_mismatch})" for row in mismatches
        )
        raise SchemaError(f"headers disagree with the schema, as in {examples}")


def _extract_export_name(root: str) -> Column:
    """Return the ``file_name=`` partition value, falling back to the path relative to ``root``."""

    def percent_decode(text: Column) -> Column:
        decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return F.when(path.contains("%"), decoded).otherwise(text)

    path = F.col("file_path")
    root = f"{root.rstrip('/')}/"
    subpath = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
    relative_path = F.coalesce(subpath, F.substring_index(path, "/", -1))
    # Decode twice: Spark escapes a partition value for the folder name, and again for the URI.
    partition_value = F.substring_index(
        F.substring_index(path, "/file_name=", -1), "/", 1
    )
    export_name = percent_decode(
        percent_decode(F.replace(partition_value, F.lit("__HIVE_DEFAULT_PARTITION__")))
    )
    return F.when(path.contains("/file_name="), export_name).otherwise(
        percent_decode(relative_path)
    )
