"""Queries that build features for pairs of papers."""

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.splitting import Split
from citeweave.graph import multigraph
from citeweave.graph.triangles import triangle_counts
from citeweave.operators import cleaning, features, pairs, selection, text_similarity
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize, resolve_output_dir
from citeweave.sources.sinks import write_table
from citeweave.sources.tables import Tables


def link_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build and write the ten text, time and graph features for every labelled pair."""
    features_df = _build_link_features(Tables(spark, data_dir))
    return write_table(
        features_df, f"{resolve_output_dir(spark, output)}/link_features"
    )


def link_features_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features with legacy journal and duplicate handling, to compare with old tables."""
    tables = Tables(spark, data_dir)
    return features.legacy_link_features(tables.labeled_pairs, tables.papers)


def link_features_with_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten features and add both papers' triangle counts."""
    tables = Tables(spark, data_dir)
    labeled_df = tables.labeled_pairs
    features_df, triangles_df = run_concurrently(
        spark,
        [
            lambda: _build_link_features(tables),
            lambda: materialize(triangle_counts(labeled_df)),
        ],
    )
    return pairs.join_on_both_endpoints(
        features_df, triangles_df, HotKeys.find(labeled_df, *pairs.ENDPOINT_COLUMNS)
    )


def pair_triangle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the triangle counts of both endpoints to each labelled pair."""
    labeled_df = Tables(spark, data_dir).labeled_pairs
    triangles_df = materialize(triangle_counts(labeled_df))
    return pairs.join_on_both_endpoints(
        labeled_df, triangles_df, HotKeys.find(labeled_df, *pairs.ENDPOINT_COLUMNS)
    )


def trial_link_features(
    spark: SparkSession, data_dir: str, *, paper_limit: int = 500
) -> DataFrame:
    """Build features for a trial subset of papers with the smallest ids, using the full graph."""
    tables = Tables(spark, data_dir)
    return features.subset_link_features(
        tables.labeled_pairs, tables.papers, paper_limit
    )


def candidate_features(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build and write the ten features for the candidate pairs, using the labelled-pair graph."""
    tables = Tables(spark, data_dir)
    features_df = features.link_features(
        tables.candidate_pairs, tables.papers, tables.labeled_pairs
    )
    return write_table(
        features_df, f"{resolve_output_dir(spark, output)}/candidate_features"
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    training_fraction: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Split the feature rows deterministically and write them partitioned by ``split_name``."""
    split = Split(training_fraction, seed)
    features_df = _build_link_features(Tables(spark, data_dir)).withColumn(
        "split_name", split.name
    )
    return write_table(
        features_df,
        f"{resolve_output_dir(spark, output)}/link_features",
        ["split_name"],
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for every labelled pair that has all ten features."""
    tables = Tables(spark, data_dir)
    features_df = features.complete_features(tables.labeled_pairs, tables.papers)
    return selection.assemble(features_df).withColumn(
        "features", vector_to_array(F.col("features"))
    )


def join_source_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the citing paper's attributes to each labelled pair."""
    tables = Tables(spark, data_dir)
    return pairs.denormalize_pairs(tables.labeled_pairs, tables.papers, ends=["src"])


def join_target_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the cited paper's attributes to each labelled pair."""
    tables = Tables(spark, data_dir)
    return pairs.denormalize_pairs(tables.labeled_pairs, tables.papers, ends=["dst"])


def pair_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both papers' cleaned attributes to each labelled pair."""
    tables = Tables(spark, data_dir)
    return pairs.denormalize_pairs(
        tables.labeled_pairs, cleaning.impute_from_title(tables.papers)
    )


def pair_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled pair with both papers' cleaned attributes and their year gap."""
    return pair_projection(spark, data_dir).withColumn(
        "time_dist", pairs.year_distance()
    )


def year_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the publication year gap for each labelled pair."""
    return pair_attributes(spark, data_dir).select(
        *pairs.ENDPOINT_COLUMNS, "label", "time_dist"
    )


def token_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens that each labelled pair's papers share in each text field."""
    return _build_paper_features(
        Tables(spark, data_dir), features.INTERSECTION_FEATURES
    )


def char_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character-level Jaccard score of each text field for each labelled pair."""
    return _build_paper_features(Tables(spark, data_dir), features.JACCARD_FEATURES)


def join_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the paper features and the graph feature separately and join them on the pair."""
    tables = Tables(spark, data_dir)
    labeled_df = tables.labeled_pairs
    hot_keys = HotKeys.find(labeled_df, *pairs.ENDPOINT_COLUMNS)
    neighbours = multigraph.neighbour_multisets(labeled_df)
    common_counts_df = multigraph.count_common_neighbours(
        pairs.distinct_pairs(labeled_df), neighbours, hot_keys
    )
    return pairs.left_join_on_pair(
        _build_paper_features(tables), common_counts_df, hot_keys
    )


def pair_bigram_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the word bigrams that each labelled pair's papers share in each text field."""
    tables = Tables(spark, data_dir)
    return text_similarity.bigram_overlap(tables.labeled_pairs, tables.papers)


def pair_normalised_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare authors, journals and words after normalising case, whitespace and punctuation."""
    tables = Tables(spark, data_dir)
    return text_similarity.normalised_overlap(tables.labeled_pairs, tables.papers)


def pair_tfidf_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF cosine similarity of each labelled pair's abstracts."""
    tables = Tables(spark, data_dir)
    return text_similarity.tfidf_cosine(tables.labeled_pairs, tables.papers)


def _build_link_features(tables: Tables) -> DataFrame:
    return features.link_features(tables.labeled_pairs, tables.papers)


def _build_paper_features(
    tables: Tables, feature_names: Sequence[str] = features.PAPER_FEATURES
) -> DataFrame:
    return features.with_paper_features(
        tables.labeled_pairs, tables.papers, feature_names
    )
