"""Queries for feature evaluation and selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.graph.multigraph import with_common_neighbours
from citeweave.jobs.feature_selection import select_features
from citeweave.operators import diagnostics, link_rates, selection
from citeweave.operators.features import (
    Featurizer,
    complete_features,
    labeled_examples,
    link_features,
)
from citeweave.operators.metrics import threshold_curve
from citeweave.operators.pairs import ENDPOINT_COLUMNS, filter_binary_labels
from citeweave.runtime.workspace import (
    freeing_shuffles,
    materialize,
    resolve_output_dir,
)
from citeweave.sources.tables import Tables


def chi_square_scores(
    spark: SparkSession, data_dir: str, *, keep: int = 1
) -> DataFrame:
    """Rank features by a chi-squared test against the label and flag the top ``keep``."""
    selection.validate_feature_count(keep)
    tables = Tables(spark, data_dir)
    ranking = selection.rank_features(
        complete_features(tables.labeled_pairs, tables.papers)
    )
    return selection.ranking_table(spark, ranking, keep)


def select_top_features(
    spark: SparkSession, data_dir: str, *, keep: int = 1
) -> DataFrame:
    """Return the features with the lowest chi-squared p-values."""
    scores_df = chi_square_scores(spark, data_dir, keep=keep)
    return scores_df.filter("selected").select(
        "slot", "feature", "p_value", "feature_rank"
    )


def project_selected_features(
    spark: SparkSession, data_dir: str, *, keep: int = 1
) -> DataFrame:
    """Return the full and selected feature vectors for each row with no missing features."""
    selection.validate_feature_count(keep)
    tables = Tables(spark, data_dir)
    features_df = materialize(complete_features(tables.labeled_pairs, tables.papers))
    return selection.with_selected_features(
        features_df, selection.rank_features(features_df)[:keep]
    )


def selected_link_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None, keep: int = 1
) -> DataFrame:
    """Select and write the top features; return one row per complete row and selected feature."""
    tables = Tables(spark, data_dir)
    features_df = link_features(tables.labeled_pairs, tables.papers)
    result = select_features(features_df, resolve_output_dir(spark, output), keep)
    selected_structs = [
        F.struct(
            F.lit(test_result.slot).alias("selected_slot"),
            F.lit(test_result.feature).alias("selected_feature"),
            F.col("features")[test_result.slot].alias("selected_value"),
        )
        for test_result in result.selected
    ]
    return result.vectors.select(
        *ENDPOINT_COLUMNS, "label", F.inline(F.array(*selected_structs))
    )


def binned_chi_square(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Bin the features and rank them by association with the label (Cramer's V)."""
    tables = Tables(spark, data_dir)
    examples_df = labeled_examples(tables.labeled_pairs, tables.papers)
    return diagnostics.rank_by_cramers_v(examples_df, bins=bins)


def feature_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, grouped by label."""
    tables = Tables(spark, data_dir)
    return diagnostics.summarise_by_label(
        link_features(tables.labeled_pairs, tables.papers)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    tables = Tables(spark, data_dir)
    return diagnostics.correlations(
        complete_features(tables.labeled_pairs, tables.papers)
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of each feature as a standalone link predictor."""
    tables = Tables(spark, data_dir)
    pairs_df = tables.labeled_pairs
    features_df = link_features(
        filter_binary_labels(pairs_df), tables.papers, edges=pairs_df
    )
    return diagnostics.single_feature_auc(features_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the labelled and candidate pairs."""
    tables = Tables(spark, data_dir)
    with freeing_shuffles(spark):
        featurizer = Featurizer.prepare(tables.papers, tables.labeled_pairs)
        feature_dfs = featurizer.features_of_each(
            tables.labeled_pairs, tables.candidate_pairs
        )
        return diagnostics.measure_feature_drift(*feature_dfs)


def approx_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's cardinality and quantiles to identify which ones need binning."""
    tables = Tables(spark, data_dir)
    return diagnostics.sketch_features(
        link_features(tables.labeled_pairs, tables.papers)
    )


def common_neighbour_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the common-neighbour count as a link classifier at every threshold."""
    pairs_df = Tables(spark, data_dir).labeled_pairs
    scored_df = with_common_neighbours(filter_binary_labels(pairs_df), edges=pairs_df)
    return threshold_curve(scored_df, "common_neighbours")


def link_rate_by_year_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link rate by publication year gap between the citing and cited papers."""
    tables = Tables(spark, data_dir)
    return link_rates.by_year_gap(tables.labeled_pairs, tables.papers)


def journal_link_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the link rate of the labelled pairs, grouped by journal pair."""
    tables = Tables(spark, data_dir)
    return link_rates.link_rate_by_journal_pair(tables.labeled_pairs, tables.papers)
