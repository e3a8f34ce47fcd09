"""File operations using the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

# Glob matching Spark's data files and partition folders.
SPARK_OUTPUT = "{part-*,[!._]*=*}"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, hadoop_path = _resolve_path(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    return sorted(
        status.getPath().toString() for status in _glob(spark, folder, pattern)
    )


def require_safe_overwrite(path: str, rows: DataFrame) -> None:
    """Raise if ``path`` is an input of ``rows`` or contains anything but previous Spark output.

    Spark deletes the target before computing the rows, so either mistake would lose data.
    """
    spark = rows.sparkSession
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    n_visible, n_output = (
        len(_glob(spark, path, pattern)) for pattern in ("[!._]*", SPARK_OUTPUT)
    )
    if fs.isFile(hadoop_path) or n_visible > n_output:
        raise FileExistsError(f"{path} holds something other than an earlier output")
    if is_input_path(path, rows):
        raise FileExistsError(
            f"{path} cannot be replaced by rows that are read from it"
        )


def is_input_path(path: str, rows: DataFrame) -> bool:
    """Return whether any input file of ``rows`` is under ``path``."""
    fs, hadoop_path = _resolve_path(rows.sparkSession, path)
    folder = urlsplit(fs.makeQualified(hadoop_path).toUri().toString())
    return any(
        source.netloc == folder.netloc and source.path.startswith(f"{folder.path}/")
        for source in map(urlsplit, rows.inputFiles())
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    fs, source = _resolve_path(spark, path)
    _, target = _resolve_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot move {path} to {new_path}")


class ManagedFolder:
    """A folder created and owned by this object. Only such folders are safe to delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._target = _resolve_path(spark, path)
        if self._system.exists(self._target) or not self._system.mkdirs(self._target):
            raise OSError(f"cannot create the new folder {path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._target)
