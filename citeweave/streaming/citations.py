"""Streaming daily citation counts per paper."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.runtime.clustering import IdFilter
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.skew import HotKeys, salted_join
from citeweave.sources.tables import PAIR_REPORTS_SCHEMA
from citeweave.streaming.feed import ReportStreamJob, deduplicate_reports

PAPER_DAY_KEY = ("dst", "observed_day")
UTC_DAY_EXPR = "date_from_unix_date(int(floor(unix_seconds(observed_at) / 86400)))"
MICROSECONDS_PER_HOUR = 3_600_000_000


class DailyCitationsJob(ReportStreamJob):
    """Upserts report and distinct citing-paper counts per paper and UTC day into ``daily_counts``.

    Reports received more than ``max_delay_hours`` after being observed go to ``late_reports``.
    Lateness uses the report's own timestamps, as a watermark would depend on delivery order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_hours: int = 24
    ) -> None:
        super().__init__(spark, folder)
        self.max_delay_hours = max_delay_hours
        base_schema = "dst bigint, observed_day date, report_count bigint"
        self.late_reports = self._log("late_reports", PAIR_REPORTS_SCHEMA)
        self.citers = self._table(
            "citers", f"{base_schema}, src bigint", clustered_by="dst"
        )
        self.counts = self._table(
            "daily_counts", f"{base_schema}, citing_papers bigint", PAPER_DAY_KEY
        )

    def transform(self, reports_df: DataFrame) -> DataFrame:
        return deduplicate_reports(reports_df.filter("label = 1 AND src <> dst"))

    def store(self, batch_df: DataFrame, version: int) -> None:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("observed_at")
        is_late = delay_micros > self.max_delay_hours * MICROSECONDS_PER_HOUR
        run_concurrently(
            self.spark,
            [
                lambda: self.late_reports.commit(version, batch_df.filter(is_late)),
                lambda: self._count(batch_df.filter(~is_late), version),
            ],
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _count(self, on_time_df: DataFrame, version: int) -> None:
        """Append the batch's citing papers, then recompute counts for the affected paper-days."""
        dated_df = on_time_df.withColumn("observed_day", F.expr(UTC_DAY_EXPR))
        self.citers.commit(
            version,
            dated_df.groupBy(*PAPER_DAY_KEY, "src").agg(
                F.count("*").alias("report_count")
            ),
        )
        # Both predicates are pushed down, pruning other papers and earlier days before the join.
        cited_filter = IdFilter.of(dated_df.select("dst").distinct()).pushed("dst")
        (first_day,) = dated_df.agg(F.min("observed_day")).first()
        recent_df = self.citers.read(version).filter(
            cited_filter & (F.col("observed_day") >= first_day)
        )
        affected_keys_df = dated_df.select(*PAPER_DAY_KEY).distinct()
        num_salts = HotKeys.find(recent_df, "dst").parts("dst")
        counts_df = (
            salted_join(
                recent_df, affected_keys_df, PAPER_DAY_KEY, "left_semi", num_salts
            )
            .groupBy(*PAPER_DAY_KEY)
            .agg(
                F.sum("report_count").alias("report_count"),
                F.count_distinct("src").alias("citing_papers"),
            )
        )
        self.counts.commit(version, counts_df)
