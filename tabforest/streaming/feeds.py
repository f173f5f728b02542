"""File-based streaming sources and helpers for starting streaming queries."""

import threading
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tabforest.sources import storage
from tabforest.sources.csv_files import parse_lines, scan_lines

_RATE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(512 * 2**30)}

# RocksDB keeps state off the executor heap, and changelog checkpointing uploads only each batch's
# changes. Row count tracking is disabled because it adds a read to every write.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, in_portions: bool = True
) -> DataFrame:
    """Stream a Parquet table in place, reading existing files and then newly added ones.

    ``in_portions`` caps the micro-batch size, so a failure in a large backlog repeats less work.
    """
    if storage.is_file(spark, path):
        # The file source rejects a single-file path, but accepts a glob matching only that file.
        parent, sep, name = path.rpartition("/")
        path = f"{parent}{sep}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**_RATE_LIMIT_OPTIONS if in_portions else {})
        .parquet(path)
    )


def read_csv_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream CSV files as they arrive in ``path``, parsed as in :func:`tabforest.read_csv`."""
    lines = scan_lines(spark.readStream.options(**_RATE_LIMIT_OPTIONS), path)
    return parse_lines(lines, schema).drop("fault", "line_text")


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key`` over its entire history, without a watermark.

    Spark shuffles every row to the task that holds the state for its key. Each Arrow batch is
    therefore deduplicated before the shuffle, so a heavily duplicated key does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``, such as ``"1 minute"``.

    Without an interval, the query processes all available data and stops. The state store defaults
    to RocksDB unless the session configures one. The session configuration is restored afterwards.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    # A query copies the session configuration when it starts.
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONFIG[key])
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def append_to_folder(
    df: DataFrame, output_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", output_path)
    return start(df.sparkSession, writer, checkpoint, interval)
