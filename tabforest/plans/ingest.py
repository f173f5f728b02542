"""Ingest raw input into typed tables and report rejected data."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabforest.functions.sql_text import quoted
from tabforest.operators.naming import NameMapping
from tabforest.sources.csv_files import (
    BAD_VALUE,
    BAD_WIDTH,
    list_files,
    parse_lines,
    read_csv_by_name,
    scan_lines,
)
from tabforest.sources.row_batches import get_accepted_rows, get_rejected_batches
from tabforest.sources.scratch import materialize, short_lived_scratch
from tabforest.sources.tables import AppendOnlyTable, StoredTable, create_local_df

log = logging.getLogger(__name__)

FILES_PER_LOAD = 100_000


def ingest_valid_batches(
    batches_df: DataFrame, keys: Sequence[str], report_dir: str
) -> DataFrame:
    """Return typed rows from valid batches; write rejections and reasons to ``report_dir``."""
    # Materialize so the batches are parsed once for both the report and the accepted rows.
    batches_df = materialize(batches_df.select(*keys, "rows"))
    report_df = StoredTable(batches_df.sparkSession, report_dir).replace(
        get_rejected_batches(batches_df, keys)
    )
    for reason, count in report_df.groupBy("reason").count().collect():
        log.info(
            "rejected %d batches as %s; they are listed in %s",
            count,
            reason,
            report_dir,
        )
    return get_accepted_rows(batches_df, keys)


def ingest_by_name(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    csv_path: str,
    schema: StructType,
    output_dir: str,
    name_mapping: NameMapping | None = None,
) -> DataFrame:
    """Union named tables and CSV files into one typed table, then write and return it.

    Columns are matched in any order, by name or by an alias in ``name_mapping``. Sources with
    missing or duplicate columns are rejected. ``<output_dir>/table`` holds ``source_name`` and the
    ``schema`` columns; ``<output_dir>/refused`` lists the rejected sources with their missing and
    duplicate columns.
    """
    name_mapping = name_mapping or NameMapping({})
    accepted_df, rejected_df = (
        df.withColumnRenamed("file_name", "source_name")
        for df in read_csv_by_name(spark, csv_path, schema, name_mapping)
    )
    for source_name, source_df in tables.items():
        if any(column_errors := name_mapping.faults(source_df.columns, schema.names)):
            error_df = create_local_df(
                spark, [(source_name, *column_errors)], rejected_df.schema.toDDL()
            )
            rejected_df = rejected_df.union(error_df)
        else:
            typed_cols = (
                F.col(quoted(field.name)).cast(field.dataType) for field in schema
            )
            accepted_df = accepted_df.union(
                name_mapping.rename(source_df).select(F.lit(source_name), *typed_cols)
            )
    report_df = StoredTable(spark, f"{output_dir}/refused").replace(rejected_df)
    log.info(
        "refused %d sources; they are listed in %s/refused",
        report_df.count(),
        output_dir,
    )
    return StoredTable(spark, f"{output_dir}/table").replace(accepted_df)


class CsvLoader:
    """Incrementally load CSV files into a typed ``table``, and malformed lines into ``quarantine``.

    A line is malformed if it has the wrong number of fields or, failing that, a value that does not
    match its column type. Files are identified by full path and parsed once. New files are first
    recorded in a manifest under a load number, then appended to both tables as one batch. This
    makes loading idempotent, even after a partial failure.
    """

    def __init__(self, spark: SparkSession, base_dir: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.table = AppendOnlyTable(
            spark, f"{base_dir}/table", f"file_name STRING, {schema.toDDL()}"
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{base_dir}/quarantine",
            "file_name STRING, line_text STRING, reason STRING",
        )
        self._files = AppendOnlyTable(
            spark, f"{base_dir}/files", "file STRING, root STRING, load_no INT"
        )

    def load(self, path: str) -> None:
        """Load the files at ``path`` that have not been loaded before."""
        load_no = self._files.read().agg(F.max("load_no")).first()[0] or 0
        if load_no and not self.quarantine.has(load_no):
            self._store(load_no)
        files_df = list_files(self.spark, path).withColumn("root", F.lit(path))
        while not (
            new_files_df := files_df.join(self._files.read(), "file", "left_anti")
        ).isEmpty():
            load_no += 1
            manifest_df = new_files_df.limit(FILES_PER_LOAD).withColumn(
                "load_no", F.lit(load_no)
            )
            self._files.append(manifest_df, load_no)
            self._store(load_no)

    @short_lived_scratch()
    def _store(self, load_no: int) -> None:
        manifest = self._files.read().filter(F.col("load_no") == load_no).collect()
        lines_df = scan_lines(
            self.spark.read, manifest[0].root, [entry.file for entry in manifest]
        )
        # Materialize so the files are parsed once for both tables.
        parsed_df = materialize(parse_lines(lines_df, self.schema))
        self.table.append(
            parsed_df.filter("fault IS NULL").drop("line_text", "fault"), load_no
        )
        quarantine_df = parsed_df.selectExpr(
            "file_name", "line_text", "fault AS reason"
        )
        self.quarantine.append(quarantine_df.filter("reason IS NOT NULL"), load_no)

    def account(self) -> DataFrame:
        """Return loaded and quarantined row counts for each file that has data lines."""
        loaded_df = self.table.read().selectExpr("file_name", "string(NULL) AS reason")
        return (
            loaded_df.unionByName(self.quarantine.read().drop("line_text"))
            .groupBy("file_name")
            .agg(
                F.expr("count(*) AS data_lines"),
                F.expr("count_if(reason IS NULL) AS loaded_rows"),
                F.expr(f"count_if(reason = '{BAD_WIDTH}') AS bad_width_rows"),
                F.expr(f"count_if(reason = '{BAD_VALUE}') AS bad_value_rows"),
            )
        )
