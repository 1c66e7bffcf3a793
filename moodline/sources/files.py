"""Hadoop FileSystem helpers for any storage Spark is configured to use: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute_folder(spark: SparkSession, path: str) -> str:
    """Return the absolute, URL-encoded path of a directory, or of the parent directory of a file or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    qualified = fs.makeQualified(hadoop_path)
    return (
        (qualified if fs.isDirectory(qualified) else qualified.getParent())
        .toUri()
        .getRawPath()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so other libraries resolve the path to the same file system as Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files at the path recursively."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getFileCount()
        if fs.exists(hadoop_path)
        else 0
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, directory: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    directory = f"{parent.rstrip('/')}/moodline-{uuid.uuid4().hex}"
    make_folder(spark, directory)
    return directory


def make_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application's JVM exits."""
    temp_dir = _make_unique_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory in ``parent`` and delete it when the context exits."""
    temp_dir = _make_unique_folder(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


class ManagedFolders:
    """Track newly published directories for retention. Only those created through this instance are deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def make(self, create_dir: Callable[[], str]) -> None:
        """Call ``create_dir`` and track the result. It must create a new directory and return its path."""
        self._made.append(create_dir())

    def keep_only(self, n_latest: int) -> None:
        """Delete all but the ``n_latest`` most recent tracked directories."""
        while len(self._made) > n_latest:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._made.pop(0))
            fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"could not rename {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
