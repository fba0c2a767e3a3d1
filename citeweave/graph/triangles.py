"""Triangle counting.

Edges are oriented from the lower-degree to the higher-degree endpoint, and each triangle is found
once, as a common successor of its two lowest-ranked vertices (Schank and Wagner, 2005). Out-degrees
are bounded by the square root of twice the number of edges, and hubs have almost no successors.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.expressions import total, uniform
from citeweave.graph.multigraph import symmetrize_edges, unsharded_adjacency_lists
from citeweave.graph.structure import Graph
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_both_endpoints,
    distinct_endpoint_ids,
)
from citeweave.operators.sets import PackedSets
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import create_local_df

# An estimate is accepted once this many standard errors fit within the tolerance.
STANDARD_ERRORS = 5
SAMPLE_GROWTH_FACTOR = 4
DEGREE_ORDER_CONDITION = (
    "degree_from < degree_to OR (degree_from = degree_to AND src < dst)"
)


def triangle_corners(graph: Graph) -> DataFrame:
    """Return one ``id`` row for each vertex of each triangle."""
    oriented_edges = materialize(_orient_edges_by_degree(graph))
    successors = PackedSets.pack(oriented_edges.toDF("id", "member", "weight"))
    triangles = _find_unsharded_triangles(
        unsharded_adjacency_lists(successors), graph.hubs
    )
    if not successors.large.isEmpty():
        _, sharded_edges = successors.divide(
            oriented_edges.select(*ENDPOINT_COLUMNS), graph.hubs
        )
        unweighted = replace(successors, chunks=successors.chunks.drop("weights"))
        triangles = triangles.union(
            unweighted.list_shared(materialize(sharded_edges), graph.hubs)
        )
    return triangles.selectExpr("explode(array(src, dst, member)) AS id")


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """Return ``id, triangles_count`` for every id in the graph of all pairs."""
    corners = triangle_corners(Graph.of_pairs(pairs)).withColumn("corners", F.lit(1))
    zero_counts = symmetrize_edges(pairs).select("id", F.lit(0))
    return (
        corners.union(zero_counts)
        .groupBy("id")
        .agg(F.sum("corners").alias("triangles_count"))
    )


def estimate_triangle_total(
    graph: Graph, tolerance: float = 0.1, sample_size: int = 20_000
) -> DataFrame:
    """Return one row with exact edge and wedge counts, and estimated triangles and transitivity.

    Uses importance sampling: each edge is sampled with probability ``rate`` times the number of
    triangles in which it could be the lowest-ranked edge, so a dense core is sampled most heavily.
    No edge then contributes more than ``1 / rate``, which bounds the variance by the total divided
    by the rate on any graph. The sample starts at about ``sample_size`` edges and grows until that
    bound puts the relative error within ``tolerance``. In the worst case it covers the whole graph
    and the count is exact.
    """
    if tolerance <= 0 or sample_size < 1:
        raise ValueError(
            "expected a positive tolerance and a sample of at least 1 edge"
        )
    num_edges, num_wedges = graph.degrees.agg(
        F.expr("coalesce(sum(degree), 0) div 2"),
        total(F.expr("CAST(degree AS decimal(19)) * (degree - 1) div 2")),
    ).first()
    oriented_edges = materialize(
        _orient_edges_by_degree(graph).select(*ENDPOINT_COLUMNS)
    )
    out_degrees = oriented_edges.groupBy(F.col("src").alias("id")).count()
    weighted_edges = materialize(
        join_on_both_endpoints(oriented_edges, out_degrees, graph.hubs)
        .selectExpr(*ENDPOINT_COLUMNS, "least(count_from - 1, count_to) AS possible")
        .filter("possible > 0")
    )
    rate = sample_size / max(weighted_edges.agg(total("possible")).first()[0], 1)
    while True:
        num_triangles = _estimate_at_rate(graph, oriented_edges, weighted_edges, rate)
        if rate >= 1 or num_triangles * rate >= (STANDARD_ERRORS / tolerance) ** 2:
            break
        rate *= SAMPLE_GROWTH_FACTOR
    return create_local_df(
        graph.edges.sparkSession,
        [
            (
                num_edges,
                num_wedges,
                num_triangles,
                3 * num_triangles / num_wedges if num_wedges else 0.0,
            )
        ],
        "edges bigint, wedges bigint, triangles bigint, transitivity double",
    )


def _orient_edges_by_degree(graph: Graph) -> DataFrame:
    return join_on_both_endpoints(graph.edges, graph.degrees, graph.hubs).selectExpr(
        f"if({DEGREE_ORDER_CONDITION}, src, dst) AS src",
        f"if({DEGREE_ORDER_CONDITION}, dst, src) AS dst",
        "greatest(degree_from, degree_to) AS dst_degree",
    )


def _find_unsharded_triangles(successors: DataFrame, hubs: HotKeys) -> DataFrame:
    """Return triangles as ``src, dst, member``, lowest rank first, from degree-weighted successors.

    Each edge carries only the successors of ``src`` ranked above ``dst``, as no others can be shared.
    """
    sorted_successors = successors.selectExpr(
        "id AS src", "sort_array(arrays_zip(weights, members)).members AS ranked"
    )
    candidates = sorted_successors.selectExpr(
        "*", "posexplode(slice(ranked, 1, size(ranked) - 1)) AS (place, dst)"
    ).selectExpr(*ENDPOINT_COLUMNS, "slice(ranked, place + 2, size(ranked)) AS above")
    joined = hubs.lookup(
        candidates, successors.selectExpr("id AS dst", "members").hint("merge"), "dst"
    )
    return joined.selectExpr(
        *ENDPOINT_COLUMNS, "explode(array_intersect(above, members)) AS member"
    )


def _estimate_at_rate(
    graph: Graph, oriented_edges: DataFrame, weighted_edges: DataFrame, rate: float
) -> int:
    """Count triangles whose lowest-ranked edge is sampled, weighted by its inverse probability."""
    edge_probabilities = weighted_edges.selectExpr(
        *ENDPOINT_COLUMNS, f"least(possible * {rate}D, 1) AS chance"
    )
    sample = materialize(
        edge_probabilities.filter(uniform(*ENDPOINT_COLUMNS) < F.col("chance"))
    )
    arcs = graph.hubs.lookup(
        oriented_edges.toDF("id", "member"),
        distinct_endpoint_ids(sample),
        "id",
        "left_semi",
    )
    sampled_triangles = PackedSets.pack(materialize(arcs)).list_shared(
        sample, graph.hubs
    )
    return round(sampled_triangles.agg(total(F.expr("1 / chance"))).first()[0])
