"""Streaming upserts of the latest label for each reported pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.pairs import ENDPOINT_COLUMNS
from citeweave.sources.tables import LABELED_PAIRS_SCHEMA
from citeweave.streaming.feed import ReportStreamJob, deduplicate_reports


class LatestLabelsJob(ReportStreamJob):
    """Upserts each pair's most recently observed label and report count into ``labels``.

    Reports are ordered by event time, so a late-arriving report never overwrites a newer one.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{LABELED_PAIRS_SCHEMA}, observed_at timestamp, report_id bigint, report_count bigint"
        self.labels = self._table("labels", schema, key=ENDPOINT_COLUMNS)

    def transform(self, reports_df: DataFrame) -> DataFrame:
        return (
            deduplicate_reports(reports_df.filter("label IS NOT NULL"))
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(
                F.max(F.struct("observed_at", "report_id", "label")).alias("latest"),
                F.count("*").alias("report_count"),
            )
            .select(*ENDPOINT_COLUMNS, "latest.*", "report_count")
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.labels.commit(version, batch_df)

    def result(self) -> DataFrame:
        return self.labels.read()
