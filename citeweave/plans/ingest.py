"""Queries that load and validate the inputs.

The raw files are archived as the tables ``paper_lines``, ``labeled_lines`` and ``candidate_lines``.
These queries restore them to text files and load them with the standard file readers.
"""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.jobs.feature_selection import select_features_from_files
from citeweave.jobs.ingest import load_parsed
from citeweave.jobs.prediction import predict_from_files
from citeweave.operators import audit
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.workspace import resolve_output_dir, new_scratch_path
from citeweave.sources import text_files
from citeweave.sources.sinks import write_lines, write_table
from citeweave.sources.tables import LINES_SCHEMA, Tables

T = TypeVar("T")

LINE_FEED = "\n"


def read_nodes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the paper CSV, including malformed records."""
    return _read_archived_file(spark, data_dir, "paper_lines", text_files.read_papers)


def read_labeled_pairs(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the valid labelled pairs; if ``strict``, fail on a malformed line."""
    return _read_archived_file(
        spark, data_dir, "labeled_lines", text_files.read_labeled_pairs
    ).valid_rows(strict)


def read_candidate_pairs(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the valid candidate pairs; if ``strict``, fail on a malformed line."""
    parsed = _read_archived_file(
        spark, data_dir, "candidate_lines", text_files.read_candidate_pairs
    )
    return parsed.valid_rows(strict)


def read_edge_list(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the labelled-pair file as directed edges; if ``strict``, fail on a malformed line."""
    return _read_archived_file(
        spark, data_dir, "labeled_lines", text_files.read_edge_list
    ).valid_rows(strict)


def load_papers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the paper CSV into a typed table."""
    output_tables = Tables(spark, resolve_output_dir(spark, output))
    return write_table(read_nodes_csv(spark, data_dir), output_tables.path("papers"))


def load_labeled_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the labelled pairs into a typed table and quarantine malformed lines."""
    parsed = _read_archived_file(
        spark, data_dir, "labeled_lines", text_files.read_labeled_pairs
    )
    return load_parsed(
        parsed, resolve_output_dir(spark, output), "labeled_pairs", strict
    )


def load_candidate_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the candidate pairs into a typed table and quarantine malformed lines."""
    parsed = _read_archived_file(
        spark, data_dir, "candidate_lines", text_files.read_candidate_pairs
    )
    return load_parsed(
        parsed, resolve_output_dir(spark, output), "candidate_pairs", strict
    )


def load_edge_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the labelled-pair file into a multigraph edge table and quarantine malformed lines."""
    parsed = _read_archived_file(
        spark, data_dir, "labeled_lines", text_files.read_edge_list
    )
    return load_parsed(parsed, resolve_output_dir(spark, output), "edges", strict)


def feature_selection_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_fraction: float = 0.7,
) -> DataFrame:
    """Build feature vectors from the three raw files and select the top feature."""
    job_args = _prepare_file_job_args(spark, data_dir, output)
    selection = select_features_from_files(
        *job_args, training_fraction=training_fraction
    )
    return selection.vectors.selectExpr(
        "src",
        "dst",
        "label",
        "features",
        f"{selection.selected[0].slot} AS selected_slot",
        "selected_features[0] AS selected_value",
    )


def original_run_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    keep: int = 1,
    paper_limit: int = 0,
) -> DataFrame:
    """Rank all twelve features from the raw files with legacy journal and duplicate handling."""
    job_args = _prepare_file_job_args(spark, data_dir, output)
    selection = select_features_from_files(
        *job_args, keep=keep, paper_limit=paper_limit, legacy=True, triangles=True
    )
    slot_col, feature_col, *result_cols = selection.ranking.columns
    row_count = F.lit(selection.vectors.count()).cast("bigint").alias("row_count")
    return selection.ranking.select(slot_col, feature_col, row_count, *result_cols)


def predict_links_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    model: str = "logistic_regression",
    training_fraction: float = 0.7,
) -> DataFrame:
    """Train and evaluate a model from the three raw files, then score every candidate pair."""
    job_args = _prepare_file_job_args(spark, data_dir, output)
    return predict_from_files(
        *job_args, model=model, training_fraction=training_fraction
    )


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the papers, the labelled pairs and the candidate pairs."""
    tables = Tables(spark, data_dir)
    return audit.row_counts({"papers": tables.papers, **_get_pair_tables(tables)})


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input's rows and the defects that would drop, duplicate or corrupt feature rows."""
    tables = Tables(spark, data_dir)
    return audit.audit_inputs(tables.papers, _get_pair_tables(tables))


def dropped_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs that get no features because an endpoint has no matching paper."""
    tables = Tables(spark, data_dir)
    return audit.find_unmatched_pairs(tables.papers, _get_pair_tables(tables))


def _get_pair_tables(tables: Tables) -> dict[str, DataFrame]:
    return {
        "labeled_pairs": tables.labeled_pairs,
        "candidate_pairs": tables.candidate_pairs,
    }


def _prepare_file_job_args(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple:
    archives = ("paper_lines", "labeled_lines", "candidate_lines")
    paths = run_concurrently(
        spark, (partial(_restore_text_file, spark, data_dir, name) for name in archives)
    )
    return spark, *paths, resolve_output_dir(spark, output), LINE_FEED


def _restore_text_file(spark: SparkSession, data_dir: str, archive: str) -> str:
    return write_lines(
        Tables(spark, data_dir).read(archive, LINES_SCHEMA), new_scratch_path(spark)
    )


def _read_archived_file(
    spark: SparkSession, data_dir: str, archive: str, reader: Callable[..., T]
) -> T:
    return reader(spark, _restore_text_file(spark, data_dir, archive), LINE_FEED)
