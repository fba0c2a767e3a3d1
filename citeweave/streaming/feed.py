"""Streaming source for pair reports and the base class for jobs that consume it."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeweave.runtime import settings
from citeweave.runtime.workspace import materialize, scratch_scope
from citeweave.sources.tables import PAIR_REPORTS_SCHEMA
from citeweave.sources.versioned import VersionedTable


def read_reports(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream reports from a single Parquet file or from a directory that may receive new files."""
    reader = spark.readStream.schema(PAIR_REPORTS_SCHEMA)
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # The file source treats a plain path as a directory, while a glob can also match a file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports by id. Redelivery can happen at any time, so state never expires.

    Streaming deduplication has no map-side step before its shuffle, so each task first drops the
    duplicates within each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["report_id"].to_numpy(), return_index=True)[1]
            )

    return reports_df.mapInArrow(deduplicate_batches, reports_df.schema).dropDuplicates(
        ["report_id"]
    )


class ReportStreamJob(ABC):
    """Base class for jobs that incrementally update tables in ``folder`` from a report stream.

    Micro-batch n is committed as version n + 1 of the job's tables. On restart Spark replays the
    unfinished batch with the same rows. Tables that already have that version skip the commit, so
    every report is applied exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, reports_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""
        return deduplicate_reports(reports_df)

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Commit one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, reports_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        settings.apply_recommended_settings(
            reports_df.sparkSession, settings.STATE_STORE_PROVIDER_CONF
        )
        writer = (
            self.transform(reports_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, reports_df: DataFrame) -> DataFrame:
        """Process all available reports, stop, and return the result."""
        self.start(reports_df, availableNow=True).awaitTermination()
        return self.result()

    def _table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...] = (),
        clustered_by: str | None = None,
    ) -> VersionedTable:
        path = f"{self.folder}/{name}"
        return VersionedTable(self.spark, path, schema, key, clustered_by=clustered_by)

    def _log(self, name: str, schema: str) -> VersionedTable:
        path = f"{self.folder}/{name}"
        return VersionedTable(self.spark, path, schema, commits_per_snapshot=None)

    def _handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch updates the streaming state once, even on a replay. It also moves
        # the work to the job's own session, because AQE is disabled in the stream's session.
        with scratch_scope(self.spark):
            self.store(materialize(batch_df, reader=self.spark), batch_id + 1)
