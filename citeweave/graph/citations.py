"""Features derived from the directed citation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.expressions import total
from citeweave.functions.text import author_names
from citeweave.graph.structure import Graph, citation_links, with_membership_flag
from citeweave.graph.triangles import triangle_corners
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_endpoint,
    join_on_both_endpoints,
    distinct_pairs,
)
from citeweave.operators.sets import PackedSets
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize


def directed_pair_features(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute co-citation, bibliographic coupling and indirect citations per distinct candidate."""
    links = materialize(citation_links(pairs))
    adjacency = _bidirectional_links(links)
    degrees = materialize(_directed_degrees(links))
    neighbour_sets = PackedSets.pack(
        adjacency.groupBy("id", "member").agg(
            F.expr("struct(max(cites) AS cites, NOT min(cites) AS cited) AS weight")
        ),
        degrees.selectExpr("id", "out_degree + in_degree"),
    )
    hot_keys = HotKeys.find(candidates, *ENDPOINT_COLUMNS)
    shared_counts = neighbour_sets.aggregate_shared(
        distinct_pairs(candidates),
        hot_keys,
        F.expr("count_if(weight_from.cites AND weight_to.cites) AS shared_references"),
        F.expr("count_if(weight_from.cited AND weight_to.cited) AS shared_citers"),
        F.expr("count_if(weight_from.cites AND weight_to.cited) AS two_step_paths"),
    )
    flagged_pairs = with_membership_flag(
        shared_counts, links.select("dst", "src"), "reverse_link"
    )
    return join_on_both_endpoints(flagged_pairs, degrees, hot_keys, "left").selectExpr(
        *ENDPOINT_COLUMNS,
        "coalesce(out_degree_from, 0) AS src_references",
        "coalesce(in_degree_to, 0) AS dst_citers",
        "shared_references",
        "shared_citers",
        "two_step_paths",
        "reverse_link",
    )


def author_citation_features(
    candidates: DataFrame, pairs: DataFrame, papers: DataFrame
) -> DataFrame:
    """Count how often the authors of each candidate's source cite its target in other papers."""
    author_hashes = F.transform(author_names("authors"), lambda name: F.xxhash64(name))
    links, author_sets, hot_keys, src_hot_keys = run_concurrently(
        pairs.sparkSession,
        [
            lambda: materialize(citation_links(pairs)),
            lambda: PackedSets.unite(
                papers.select("id", author_hashes.alias("members"))
            ),
            lambda: HotKeys.find(candidates, *ENDPOINT_COLUMNS),
            lambda: HotKeys.find(pairs, "src"),
        ],
    )
    # Build one set per paper containing both its own authors and the authors who cite it.
    citing_authors = author_sets.list_members(links.toDF("id", "cited"), src_hot_keys)
    author_roles = author_sets.entries.withColumn("wrote", F.lit(True)).union(
        citing_authors.select("cited", "member", F.lit(False))
    )
    paper_author_stats = materialize(
        author_roles.groupBy("id", "member").agg(
            F.expr(
                "struct(max(wrote) AS wrote, count_if(NOT wrote) AS citations) AS weight"
            )
        )
    )
    other_citations = "if(weight_from.wrote, weight_to.citations - int(is_link), 0)"
    citation_counts = PackedSets.pack(paper_author_stats).aggregate_shared(
        with_membership_flag(distinct_pairs(candidates), links, "is_link"),
        hot_keys,
        F.expr(f"int(count_if({other_citations} > 0)) AS citing_authors"),
        total(F.expr(other_citations)).alias("author_citations"),
    )
    return join_on_endpoint(
        citation_counts, author_sets.summaries, "src", hot_keys, "left"
    ).selectExpr(
        *ENDPOINT_COLUMNS,
        "int(coalesce(size_from, 0)) AS src_authors",
        "citing_authors",
        "author_citations",
    )


def vertex_profile(pairs: DataFrame) -> DataFrame:
    """Compute each linked paper's degrees, clustering coefficient and mean neighbour degree."""
    graph = Graph.of_links(pairs)
    neighbour_stats = (
        graph.from_neighbours(graph.degrees)
        .groupBy("id")
        .agg(
            F.count("*").alias("degree"), F.avg("degree").alias("mean_neighbour_degree")
        )
    )
    triangle_counts = (
        triangle_corners(graph).groupBy("id").agg(F.count("*").alias("triangles"))
    )
    return (
        _directed_degrees(citation_links(pairs))
        .join(neighbour_stats, "id")
        .join(triangle_counts, "id", "left")
        .selectExpr(
            "id",
            "out_degree",
            "in_degree",
            "degree",
            "coalesce(try_divide(2 * triangles, double(degree) * (degree - 1)), 0) AS clustering",
            "mean_neighbour_degree",
        )
    )


def _bidirectional_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, flagging whether ``id`` cites ``member``."""
    return links.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, member, cites)"
    )


def _directed_degrees(links: DataFrame) -> DataFrame:
    return (
        _bidirectional_links(links)
        .groupBy("id")
        .agg(
            F.expr("count_if(cites) AS out_degree"),
            F.expr("count_if(NOT cites) AS in_degree"),
        )
    )
