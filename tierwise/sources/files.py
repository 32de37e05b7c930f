"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return sorted entry names matching a glob, or an empty list if the folder does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        s.getPath().getName() for s in fs.listStatus(hadoop_path, name_filter)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, target_path = _get_fs_and_path(spark, f"{folder}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{folder}/_draft-{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was created by another writer")


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder. Only that folder is deleted when Spark exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder. Only that folder is deleted on context exit."""
    path = create_temporary_folder(spark, parent, prefix)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
