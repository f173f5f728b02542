"""Working space in the folder that all executors share, named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tabforest.sources.storage import OwnedPath

_temp_paths: ContextVar[list[OwnedPath]] = ContextVar("short_lived")


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = OwnedPath(
        spark, f"{_get_shared_folder(spark)}/tabforest-{purpose}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    _temp_paths.get([]).append(folder)
    return folder.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block.

    Use this for steps that persist their results elsewhere, especially streaming micro-batches.
    """
    folders: list[OwnedPath] = []
    token = _temp_paths.set(folders)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage: the rows are computed once, are stable across reads, and survive
    executor loss. Column and partition pruning still apply.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
