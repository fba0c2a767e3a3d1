"""Queries for unsupervised link scoring and recommendation."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.functions.splitting import Split
from citeweave.graph import (
    citations,
    collaborators,
    history,
    paths,
    scores,
    suggestions,
)
from citeweave.graph.random_walks import rooted_pagerank
from citeweave.graph.structure import Graph
from citeweave.runtime.workspace import resolve_output_dir
from citeweave.sources.sinks import write_table
from citeweave.sources.tables import Tables


def neighbourhood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate pair with five standard neighbourhood similarity measures."""
    tables = Tables(spark, data_dir)
    return scores.neighbourhood_scores(
        tables.candidate_pairs, Graph.of_links(tables.labeled_pairs)
    )


def neighbourhood_score_auc(
    spark: SparkSession, data_dir: str, *, training_fraction: float = 0.7
) -> DataFrame:
    """Compare the five neighbourhood scores by ROC AUC on held-out links."""
    pairs_df = Tables(spark, data_dir).labeled_pairs
    return scores.held_out_score_auc(pairs_df, Split(training_fraction))


def holdout_graph_features(
    spark: SparkSession, data_dir: str, *, training_fraction: float = 0.7
) -> DataFrame:
    """Build graph features from positive training links only, to prevent label leakage."""
    pairs_df = Tables(spark, data_dir).labeled_pairs
    return scores.holdout_graph_features(pairs_df, Split(training_fraction))


def directed_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute directed citation features for each candidate pair."""
    tables = Tables(spark, data_dir)
    return citations.directed_pair_features(
        tables.candidate_pairs, tables.labeled_pairs
    )


def author_citation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each candidate pair's source authors cite the target in other papers."""
    tables = Tables(spark, data_dir)
    return citations.author_citation_features(
        tables.candidate_pairs, tables.labeled_pairs, tables.papers
    )


def katz_scores(
    spark: SparkSession, data_dir: str, *, damping: float = 0.005
) -> DataFrame:
    """Compute each candidate pair's Katz score, truncated to walks of up to three hops."""
    tables = Tables(spark, data_dir)
    return paths.katz_scores(
        tables.candidate_pairs, Graph.of_links(tables.labeled_pairs), damping
    )


def pair_distances(
    spark: SparkSession, data_dir: str, *, max_distance: int = 4
) -> DataFrame:
    """Compute each candidate pair's shortest-path distance in the link graph."""
    tables = Tables(spark, data_dir)
    graph = Graph.of_links(tables.labeled_pairs)
    return paths.pair_distances(tables.candidate_pairs, graph, max_distance)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reported pair's graph features as of the report's arrival time."""
    tables = Tables(spark, data_dir)
    return history.point_in_time_features(tables.pair_reports, tables.labeled_pairs)


def approx_rooted_pagerank(
    spark: SparkSession, data_dir: str, *, walks: int = 96, tolerance: float = 0.001
) -> DataFrame:
    """Estimate the target's rooted PageRank using random walks that restart at the pair's source.

    More ``walks`` reduce the sampling error. Walks stop once their remaining contribution is below
    ``tolerance``.
    """
    tables = Tables(spark, data_dir)
    graph = Graph.of_links(tables.labeled_pairs)
    return rooted_pagerank(
        tables.candidate_pairs, graph, walks=walks, tolerance=tolerance
    )


def collaborator_suggestions(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Suggest collaborators for each author from mutual citations, excluding co-authors."""
    tables = Tables(spark, data_dir)
    return collaborators.suggest_collaborators(tables.papers, tables.labeled_pairs, k)


def recommend_links(
    spark: SparkSession, data_dir: str, *, output: str | None = None, k: int = 10
) -> DataFrame:
    """Write each paper's top ``k`` unlinked papers, ranked by common-neighbour count."""
    top_k_df = suggestions.recommend_links(
        Graph.of_links(Tables(spark, data_dir).labeled_pairs), k
    )
    return write_table(top_k_df, f"{resolve_output_dir(spark, output)}/suggestions")


def recommendation_recall(
    spark: SparkSession, data_dir: str, *, training_fraction: float = 0.7
) -> DataFrame:
    """Measure the recall of common-neighbour recommendations on held-out links."""
    pairs_df = Tables(spark, data_dir).labeled_pairs
    return suggestions.recommendation_recall(pairs_df, Split(training_fraction))


def cold_start_suggestions(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Suggest links based on title tokens for papers that have no links yet."""
    tables = Tables(spark, data_dir)
    return suggestions.cold_start_suggestions(tables.papers, tables.labeled_pairs, k)


def similar_title_links(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find all pairs of papers whose title token similarity is at least ``threshold``."""
    tables = Tables(spark, data_dir)
    return suggestions.similar_titles(tables.papers, tables.labeled_pairs, threshold)


def approx_similar_abstract_links(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    band_width: int = 4,
    recall: float = 0.97,
) -> DataFrame:
    """Find pairs of papers with similar abstracts using an approximate similarity join.

    A pair at the threshold is found with probability ``recall``, regardless of the other papers. A
    ``band_width`` of w keeps false-positive candidates rare for up to 20**w papers: use 5 for
    millions and 7 for a billion.
    """
    tables = Tables(spark, data_dir)
    papers_df = tables.papers
    pairs_df = tables.labeled_pairs
    return suggestions.similar_abstracts(
        papers_df, pairs_df, threshold, band_width, recall
    )


def approx_similar_neighbourhoods(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.4
) -> DataFrame:
    """Find unlinked pairs of papers whose neighbourhood similarity is at least ``threshold``."""
    graph = Graph.of_links(Tables(spark, data_dir).labeled_pairs)
    return suggestions.similar_neighbourhoods(graph, threshold)
