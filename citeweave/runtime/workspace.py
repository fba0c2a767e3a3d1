"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Intermediate results are written as Parquet and read back. This protects them against executor
loss, truncates their lineage, and gives the planner measured sizes for choosing join strategies.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from citeweave.runtime import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="citeweave-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path in the checkpoint directory."""
    return (
        output_dir or f"{get_checkpoint_dir(spark)}/citeweave-output-{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or the application ends."""
    scratch_dir = _scoped_scratch_dir.get() or _get_scratch_dir(
        spark, get_checkpoint_dir(spark)
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back with ``reader`` (default: its session)."""
    spark = reader or df.sparkSession
    return _write_and_read(df, spark, new_scratch_path(spark))


class IterationState:
    """State of an iterative algorithm. Only the latest version is kept on disk."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previously stored version."""
        spark, previous_path = df.sparkSession, self._path
        self._path = new_scratch_path(spark)
        materialized_df = _write_and_read(df, spark, self._path)
        if previous_path is not None:
            files.remove_dir(spark, previous_path)
        return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they remain until the next garbage collection, and a multi-step job needs disk space
    for all of its shuffles at once. An explicit session setting is left unchanged.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_CONF)


def _write_and_read(df: DataFrame, reader: SparkSession, path: str) -> DataFrame:
    df.write.parquet(path)
    return reader.read.schema(df.schema).parquet(path)


@functools.cache
def _get_scratch_dir(spark: SparkSession, parent: str) -> str:
    return files.create_temp_dir(spark, parent)
