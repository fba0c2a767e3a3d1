"""Batch job that builds feature vectors from papers and pairs and selects the top features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citeweave.functions.splitting import Split
from citeweave.graph.triangles import triangle_counts
from citeweave.jobs.ingest import InputTables, ingest_files
from citeweave.operators import features, selection
from citeweave.operators.features import FEATURES, TRIANGLE_FEATURES, has_all_features
from citeweave.operators.pairs import ENDPOINT_COLUMNS, join_on_both_endpoints
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize
from citeweave.sources.sinks import write_report, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSelectionResult:
    """The ``selected`` features, best first, the full ``ranking``, and the saved ``vectors``."""

    selected: list[selection.FeatureTestResult]
    ranking: DataFrame
    vectors: DataFrame


def select_features(
    features_df: DataFrame,
    output: str,
    keep: int = 1,
    split: Split | None = None,
    feature_names: Sequence[str] = FEATURES,
) -> FeatureSelectionResult:
    """Select the top ``keep`` features of a feature table and write the results to ``output``.

    Writes ``vectors`` (full and reduced, partitioned by ``split_name`` if a split is given),
    ``feature_ranking``, and ``quarantine/incomplete_features`` for rows with a null feature.
    """
    selection.validate_feature_count(keep, feature_names)
    spark = features_df.sparkSession
    features_df = materialize(features_df)
    complete_df = features_df.filter(has_all_features())
    incomplete_df = features_df.filter(~has_all_features())
    ranking = selection.rank_features(complete_df, feature_names)
    selected = ranking[:keep]
    ranking_df = selection.ranking_table(spark, ranking, keep)
    partition_columns = {} if split is None else {"split_name": split.name}
    vectors = selection.with_selected_features(
        complete_df, selected, feature_names
    ).withColumns(partition_columns)
    saved_vectors, _, _ = run_concurrently(
        spark,
        [
            lambda: write_table(vectors, f"{output}/vectors", list(partition_columns)),
            lambda: write_table(
                incomplete_df, f"{output}/quarantine/incomplete_features"
            ),
            lambda: write_report(ranking_df, f"{output}/feature_ranking"),
        ],
    )
    for result in selected:
        log.info(
            "selected slot %d, %s, with p-value %g",
            result.slot,
            result.feature,
            result.p_value,
        )
    return FeatureSelectionResult(selected, ranking_df, saved_vectors)


def select_features_from_files(
    spark: SparkSession,
    papers_path: str,
    labeled_path: str,
    candidates_path: str,
    output: str,
    line_separator: str | None = None,
    *,
    training_fraction: float = 0.7,
    keep: int = 1,
    paper_limit: int = 0,
    legacy: bool = False,
    triangles: bool = False,
) -> FeatureSelectionResult:
    """Run the end-to-end job, from the three raw files to vectors and the top ``keep`` features.

    In addition to the outputs of ``select_features``, writes the typed inputs, their malformed
    lines under ``quarantine``, and the ``input_rows`` report to ``output``. The labelled file is
    also parsed as an edge list, with more lenient rules, and graph features are computed from that.

    A positive ``paper_limit`` keeps only that many papers, those with the smallest ids, but still
    uses the whole graph. ``legacy`` applies the journal and duplicate handling of
    ``legacy_link_features``. ``triangles`` adds both endpoints' triangle counts as slots 10 and 11.
    """
    split = Split(training_fraction)
    feature_names = FEATURES + (TRIANGLE_FEATURES if triangles else ())
    selection.validate_feature_count(keep, feature_names)
    if paper_limit < 0:
        raise ValueError(f"the paper limit must not be negative, got {paper_limit}")
    inputs = ingest_files(
        spark, papers_path, labeled_path, candidates_path, output, line_separator
    )

    def run_selection() -> FeatureSelectionResult:
        features_df = _build_feature_rows(inputs, paper_limit, legacy, triangles)
        return select_features(features_df, output, keep, split, feature_names)

    return run_concurrently(spark, [run_selection, lambda: inputs.report_rows(output)])[
        0
    ]


def _build_feature_rows(
    inputs: InputTables, paper_limit: int, legacy: bool, triangles: bool
) -> DataFrame:
    tables = (inputs.labeled_pairs, inputs.papers, inputs.edges)
    if paper_limit:
        tables = features.subset_inputs(*tables, paper_limit)
    features_df = (
        features.legacy_link_features(*tables)
        if legacy
        else features.link_features(*tables)
    )
    if not triangles:
        return features_df
    counts = materialize(triangle_counts(inputs.edges))
    return join_on_both_endpoints(
        features_df, counts, HotKeys.find(inputs.labeled_pairs, *ENDPOINT_COLUMNS)
    )
