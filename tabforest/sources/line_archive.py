"""Restore CSV exports from an archive table that stores one row per line.

The table has ``line_id`` (unique), ``file_name``, ``line_no`` and ``line_text``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.sources.csv_files import NOT_BLANK

LINE_ORDER = ("line_no", "line_id")


def restore_exports(
    lines_df: DataFrame, folder: str, lines_per_part: int = 250_000
) -> None:
    """Append the archived exports to ``folder`` as CSV files that :mod:`csv_files` can read.

    Each file is written by a single task, so a large export is split into part files of about
    ``lines_per_part`` lines, each starting with the export's header.
    """
    parts_df = lines_df.selectExpr(
        "file_name", f"line_no DIV {lines_per_part:d} AS part", *LINE_ORDER, "line_text"
    )
    first_lines_df = (
        parts_df.filter(NOT_BLANK)
        .groupBy("file_name", "part")
        .agg(F.min(F.struct(*LINE_ORDER, "line_text")).alias("first_line"))
    )
    # The window partitions stay small because there is only one row per part.
    repeated_headers_df = (
        first_lines_df.withColumn(
            "header", F.min("first_line").over(Window.partitionBy("file_name"))
        )
        .filter("first_line != header")
        .select("file_name", "part", "header.*")
    )
    (
        parts_df.unionByName(repeated_headers_df)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", *LINE_ORDER)
        .select("file_name", "part", "line_text")
        .write.mode("append")
        .partitionBy("file_name", "part")
        .text(folder)
    )
