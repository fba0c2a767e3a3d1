"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in ``parent`` that is deleted when the application exits."""
    file_system, temp_dir = _create_unique_dir(spark, parent)
    file_system.deleteOnExit(temp_dir)
    return temp_dir.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory in ``parent`` that is deleted when the context exits."""
    file_system, temp_dir = _create_unique_dir(spark, parent)
    try:
        yield temp_dir.toString()
    finally:
        file_system.delete(temp_dir, True)


def remove_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a scratch directory written by this run."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    file_system.delete(path, True)


def _create_unique_dir(spark: SparkSession, parent: str):
    file_system, path = _resolve_hadoop_path(
        spark, f"{parent}/citeweave-scratch-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(path)
    return file_system, path


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
