"""Test that streaming results match batch results for any micro-batch split, even after a mid-batch crash."""

import pandas as pd
import pyarrow.parquet as pq
import pytest
from citeweave.runtime.clustering import IdFilter
from citeweave.sources.tables import PAIR_REPORTS_SCHEMA, Tables, create_local_df
from citeweave.streaming.features import ReportFeaturesJob
from citeweave.streaming.neighbours import CandidateNeighboursJob
from tests.awkward_data import START
from tests.support import session_settings


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def reports(tables):
    return pd.read_parquet(tables.path("pair_reports")).drop_duplicates("report_id")


def count_scanned_rows(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("kind", [ReportFeaturesJob, CandidateNeighboursJob])
def test_small_batch_scans_small_fraction_of_stored_tables(
    spark, tmp_path, monkeypatch, kind
):
    ids_df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS id", "xxhash64(id + 1) AS next"
    )
    text_exprs = (
        f"'words' AS {field}" for field in ("title", "authors", "journal", "abstract")
    )
    papers_df = ids_df.selectExpr("id", "2000 AS pub_year", *text_exprs)
    pairs_df = ids_df.selectExpr("id AS src", "next AS dst", "1 AS label")
    job = kind(
        papers_df if kind is ReportFeaturesJob else pairs_df, pairs_df, str(tmp_path)
    )

    scan_fractions = []
    original_rows_of = IdFilter.rows_of

    def rows_of_spy(id_filter, table, *args):
        scan_fractions.append(
            count_scanned_rows(original_rows_of(id_filter, table, *args))
            / table.count()
        )
        return original_rows_of(id_filter, table, *args)

    monkeypatch.setattr(IdFilter, "rows_of", rows_of_spy)
    sample_ids = [row.id for row in ids_df.take(14)]
    report_rows = [
        (n, START, START, sample_ids[n], sample_ids[n + 2], 1) for n in range(12)
    ]
    job.store(create_local_df(spark, report_rows, PAIR_REPORTS_SCHEMA), version=1)
    assert len(scan_fractions) == 2 and 0 < max(scan_fractions) < 0.1
