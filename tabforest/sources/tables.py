"""Parquet table readers, and output tables with overwrite, append or upsert semantics."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabforest.operators.parallelism import repartition_for_write
from tabforest.sources import storage
from tabforest.sources.versions import VersionedFolder

# The name prefix of StoredTable data files, and the files written by this run, keyed by path.
_OWNED_PREFIX = "tabforest-"
_written: dict[str, storage.OwnedPath] = {}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows. Reading it does not start a Python worker."""
    schema, rows = StructType.fromDDL(columns), list(rows)
    column_values = {
        name: [row[i] for row in rows] for i, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


class _ParquetOutput:
    """A directory of Parquet files that supports one writer at a time.

    If a schema is given, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return bool(storage.names_in(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return self._scan([self.path] if self.exists() else [])

    def _scan(self, paths: list[str]) -> DataFrame:
        if self.schema is None:
            if not paths:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return self.spark.read.parquet(*paths)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    @contextmanager
    def _staged(self, df: DataFrame, partition_by: str | None = None) -> Iterator[str]:
        """Write ``df`` to a hidden staging directory and yield its path."""
        staging_dir = storage.OwnedPath(
            self.spark, f"{self.path}/_incoming-{uuid.uuid4().hex}"
        )
        try:
            df.write.parquet(staging_dir.path, partitionBy=partition_by)
            yield staging_dir.path
        finally:
            staging_dir.remove()


class StoredTable(_ParquetOutput):
    """A plain Parquet table overwritten in full or by partition. New rows may derive from the old.

    New data is fully staged before it is swapped in, so a failed job leaves the table unchanged.
    A job killed during the swap leaves both old and new files until it is rerun. Replaced files
    from the same run are deleted. Those from earlier runs are moved to ``_replaced``, which
    readers skip. A directory containing files that tabforest did not write is rejected.
    """

    def replace(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows.

        If ``partition_by`` is given, the output is partitioned by that column.
        """
        old_files = self._own_files()
        with self._staged(df, partition_by) as staging_dir:
            self._exchange(old_files, staging_dir)
        self.schema = df.schema
        return self.read()

    def replace_partitions(
        self, df: DataFrame, column: str, emptied: Iterable = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``emptied``."""
        with self._staged(repartition_for_write(df, column), column) as staging_dir:
            dirs = {
                *storage.names_in(self.spark, staging_dir),
                *(f"{column}={v}" for v in emptied),
            }
            self._exchange(
                [f for name in dirs for f in self._own_files(f"{name}/")], staging_dir
            )

    def _files(self, root: str, subdir: str = "") -> Iterator[str]:
        """Yield file paths in ``subdir`` and its partition directories, relative to ``root``."""
        for name in storage.names_in(self.spark, f"{root}/{subdir}"):
            if "=" in name and not storage.is_file(
                self.spark, f"{root}/{subdir}{name}"
            ):
                yield from self._files(root, f"{subdir}{name}/")
            else:
                yield f"{subdir}{name}"

    def _own_files(self, subdir: str = "") -> list[str]:
        files = list(self._files(self.path, subdir))
        for file in files:
            if not file.rpartition("/")[2].startswith(_OWNED_PREFIX):
                raise FileExistsError(
                    f"{self.path} holds {file}, which tabforest did not write"
                )
        return files

    def _exchange(self, old_files: list[str], staging_dir: str) -> None:
        with ExitStack() as rollback:
            for file in self._files(staging_dir):
                subdir, sep, name = file.rpartition("/")
                owned = storage.OwnedPath(
                    self.spark, f"{self.path}/{subdir}{sep}{_OWNED_PREFIX}{name}"
                )
                rollback.callback(owned.remove)
                storage.rename(self.spark, f"{staging_dir}/{file}", owned.path)
                _written[owned.path] = owned
            rollback.pop_all()
        for file in old_files:
            if owned := _written.pop(f"{self.path}/{file}", None):
                owned.remove()
            else:
                storage.rename(
                    self.spark, f"{self.path}/{file}", f"{self.path}/_replaced/{file}"
                )


class AppendOnlyTable(_ParquetOutput):
    """An append-only Parquet table that stores each batch at most once, in its own directory.

    A batch is committed by renaming its staging directory. Appending reads no other batch.
    """

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return super().read().drop("stored_batch")

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return storage.exists(self.spark, self._folder_of(batch_no))

    def append(self, df: DataFrame, batch_no: int | None = None) -> bool:
        """Append ``df`` as a batch. Skip it and return False if ``batch_no`` already exists."""
        if batch_no is not None and self.has(batch_no):
            return False
        with self._staged(df) as staging_dir:
            name = uuid.uuid4() if batch_no is None else batch_no
            storage.rename(self.spark, staging_dir, self._folder_of(name))
        return True

    def _folder_of(self, name: object) -> str:
        return f"{self.path}/stored_batch={name}"


class UpsertTable(_ParquetOutput):
    """A table with one row per key, maintained by upserts.

    ``combine`` reduces its input to one row per key. Small tables are rewritten on every merge.
    Large tables use merge-on-read: loads accumulate as deltas until compaction is worthwhile,
    so frequent streaming micro-batches do not each require a full table scan.
    """

    versions_kept = 3
    small_bytes = 128 * 2**20
    max_waiting_loads = 200

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._combine = combine
        self.folder = VersionedFolder(spark, path, self.versions_kept)
        self._loads = VersionedFolder(
            spark, f"{path}/loads", keep=2 * self.max_waiting_loads
        )

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        paths = list(self._parts().values())
        return self._combine(self._scan(paths)) if len(paths) > 1 else self._scan(paths)

    def merge(self, df: DataFrame) -> None:
        """Atomically upsert ``df``, inserting new keys and updating existing ones."""
        paths_by_version = self._parts()
        paths = list(paths_by_version.values())
        target = self.folder
        if self._can_wait(paths):
            target = self._loads
        elif paths:
            df = df.unionByName(self._scan(paths))
        with target.new_version(max(paths_by_version, default=0) + 1) as version:
            self._combine(df).write.parquet(target.path_of(version))

    def _parts(self) -> dict[int, str]:
        """Return the paths of the latest base version and later deltas, keyed by version number."""
        base = self.folder.current()
        if base is None:
            return {}
        deltas = (
            delta for delta in self._loads.versions() if delta.number > base.number
        )
        paths_by_version = {base.number: self.folder.path_of(base)}
        return paths_by_version | {
            delta.number: self._loads.path_of(delta) for delta in deltas
        }

    def _can_wait(self, paths: list[str]) -> bool:
        if not 0 < len(paths) <= self.max_waiting_loads:
            return False
        base_bytes, *delta_bytes = (storage.size(self.spark, path) for path in paths)
        return base_bytes > max(self.small_bytes, 2 * sum(delta_bytes))
