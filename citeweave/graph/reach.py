"""Two-hop neighbourhood sizes, estimated with mergeable sketches (Boldi, Rosa and Vigna, 2011)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.graph.structure import Graph


def estimate_two_hop_reach(graph: Graph, sketch_bits: int = 11) -> DataFrame:
    """Return ``id, degree, reach``, with the approximate number of other vertices within two hops.

    Each vertex gets a HyperLogLog sketch of itself and its neighbours, and the sketches of a
    vertex's neighbours are merged. A hub thus shuffles about a kilobyte per edge instead of its
    full adjacency list. The relative standard error is ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    sketches = (
        graph.arcs.union(graph.degrees.select("id", "id"))
        .groupBy("id")
        .agg(F.hll_sketch_agg("neighbour", sketch_bits).alias("sketch"))
    )
    return (
        graph.from_neighbours(sketches)
        .groupBy("id")
        .agg(
            F.count("*").alias("degree"),
            F.expr(
                "greatest(hll_sketch_estimate(hll_union_agg(sketch)) - 1, count(*)) AS reach"
            ),
        )
    )
