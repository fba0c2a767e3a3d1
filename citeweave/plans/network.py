"""Queries on the structure of the citation network."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.functions.splitting import Split
from citeweave.graph import citations, cores, multigraph, triangles
from citeweave.graph import pagerank as ranking
from citeweave.graph.communities import detect_communities
from citeweave.graph.components import connected_components
from citeweave.graph.embeddings import embed_vertices
from citeweave.graph.reach import estimate_two_hop_reach
from citeweave.graph.structure import Graph
from citeweave.runtime.workspace import resolve_output_dir
from citeweave.sources.sinks import write_table
from citeweave.sources.tables import Tables


def neighbour_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vertex's undirected adjacency list in the graph of all labelled pairs."""
    return multigraph.neighbour_lists(Tables(spark, data_dir).labeled_pairs)


def collect_neighbours(
    spark: SparkSession, data_dir: str, *, direction: str = "either"
) -> DataFrame:
    """Return the adjacency lists as one row per vertex and neighbour, which scales to any degree."""
    return multigraph.neighbour_counts(Tables(spark, data_dir).labeled_pairs, direction)


def join_pair_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each labelled pair's common neighbours, with their counts at both endpoints."""
    pairs_df = Tables(spark, data_dir).labeled_pairs
    return multigraph.list_common_neighbours(pairs_df, edges=pairs_df)


def common_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbours of each labelled pair's endpoints."""
    pairs_df = Tables(spark, data_dir).labeled_pairs
    return multigraph.with_common_neighbours(pairs_df, edges=pairs_df)


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles through each vertex of the graph of all labelled pairs."""
    return triangles.triangle_counts(Tables(spark, data_dir).labeled_pairs)


def approx_triangle_total(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.1,
    sample_size: int = 20_000,
) -> DataFrame:
    """Estimate the triangle count and transitivity of the graph of all labelled pairs.

    The sample starts at about ``sample_size`` edges and grows until the relative error is within
    ``tolerance``.
    """
    graph = Graph.of_pairs(Tables(spark, data_dir).labeled_pairs)
    return triangles.estimate_triangle_total(graph, tolerance, sample_size)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked paper's k-core number, which separates dense regions from mere hubs."""
    return cores.core_numbers(Graph.of_links(Tables(spark, data_dir).labeled_pairs))


def vertex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked paper's in/out citation counts, degree and clustering coefficient."""
    return citations.vertex_profile(Tables(spark, data_dir).labeled_pairs)


def pagerank(spark: SparkSession, data_dir: str, *, damping: float = 0.85) -> DataFrame:
    """Compute each paper's PageRank in the citation graph, to a tolerance of 0.01."""
    return ranking.pagerank(Tables(spark, data_dir).labeled_pairs, damping)


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph."""
    return connected_components(Graph.of_links(Tables(spark, data_dir).labeled_pairs))


def link_communities(
    spark: SparkSession, data_dir: str, *, sweeps: int = 7
) -> DataFrame:
    """Detect communities of densely linked papers, where missing links are most likely."""
    return detect_communities(
        Graph.of_links(Tables(spark, data_dir).labeled_pairs), sweeps
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of papers within two hops of each paper."""
    return estimate_two_hop_reach(Graph.of_links(Tables(spark, data_dir).labeled_pairs))


def vertex_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    dimensions: int = 32,
) -> DataFrame:
    """Learn and write an embedding for each paper, using only the training links."""
    graph = Graph.of_training_links(Tables(spark, data_dir).labeled_pairs, Split())
    embeddings_df = embed_vertices(graph, dimensions)
    return write_table(embeddings_df, f"{resolve_output_dir(spark, output)}/embeddings")
