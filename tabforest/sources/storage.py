"""File listing and small-file I/O via the Hadoop FileSystem API, for any path Spark can read.

PySpark has no API for these operations, so this is the only module that accesses the JVM directly.
"""

import re

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as Spark reports it in file metadata."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        _resolve(spark, fs.makeQualified(hadoop_path).toString())[1].toUri().toString()
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder, if it exists, excluding those that Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not re.fullmatch(r"\..*|_[^=]*", name))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not exist, creating parents as needed."""
    fs, source_path = _resolve(spark, path)
    _, target_path = _resolve(spark, new_path)
    if fs.exists(target_path):
        raise FileExistsError(new_path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def input_file_count(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names from the JVM."""
    return len(df._jdf.inputFiles())


class OwnedPath:
    """A path that did not exist before this run claimed it, and is therefore safe to delete.

    All deletions in the library go through this class.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file_system, self._location = _resolve(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self.path = path

    def remove(self) -> None:
        """Delete the path recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Create the path as a folder and register it for deletion when the application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
