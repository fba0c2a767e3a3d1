"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.graph.multigraph import symmetrize_edges
from citeweave.graph.structure import Graph, undirected_edges
from citeweave.operators.pairs import ENDPOINT_COLUMNS, join_on_both_endpoints
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize

POINTER_JUMPS = 3


def connected_components(graph: Graph) -> DataFrame:
    """Return ``id, component, component_size``, labelling each component by its minimum id.

    In each iteration, every vertex points to its neighbour with the smallest hash. Each pointer
    chain ends in a 2-cycle, and a vertex is contracted into the vertex a few hops along its chain.
    The graph shrinks by a constant factor per iteration, so the iteration count is logarithmic in
    the graph's size rather than proportional to its diameter.
    """
    edges, contractions = graph.edges, []
    for level in itertools.count():
        hot_keys = HotKeys.find(edges, *ENDPOINT_COLUMNS)
        leader_mapping = materialize(_choose_leaders(edges, level, hot_keys))
        contractions.append(leader_mapping)
        contracted_edges = join_on_both_endpoints(
            edges, leader_mapping, hot_keys
        ).select("leader_from", "leader_to")
        edges = materialize(undirected_edges(contracted_edges.toDF(*ENDPOINT_COLUMNS)))
        if edges.isEmpty():
            break

    leaders = contractions.pop()
    for leader_mapping in reversed(contractions):
        leaders = (
            HotKeys.find(leader_mapping, "leader")
            .lookup(leader_mapping, leaders.toDF("leader", "final"), "leader", "left")
            .selectExpr("id", "coalesce(final, leader) AS leader")
        )
    return label_groups_by_min_id(materialize(leaders), "component")


def label_groups_by_min_id(membership: DataFrame, output_col: str) -> DataFrame:
    """Label each group in a materialised ``id, group`` table by its minimum id and add its size."""
    membership = membership.toDF("id", "label")
    group_stats = membership.groupBy("label").agg(
        F.min("id").alias(output_col), F.count("*").alias(f"{output_col}_size")
    )
    return (
        HotKeys.find(membership, "label")
        .lookup(membership, group_stats, "label")
        .drop("label")
    )


def _choose_leaders(edges: DataFrame, level: int, hot_keys: HotKeys) -> DataFrame:
    """Return ``id, leader``, choosing the lower-hashed of the last two vertices on each path."""

    def priority_expr(vertex_col: str) -> str:
        return f"xxhash64('{level}', {vertex_col})"

    pointers = (
        symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.expr(f"min_by(neighbour, {priority_expr('neighbour')}) AS next"))
    )
    # Extend paths by prepending, so a join key's frequency never exceeds its vertex's degree.
    paths = pointers.selectExpr("id", "id AS last", "next")
    for _ in range(POINTER_JUMPS - 1):
        path_suffixes = paths.withColumnRenamed("id", "via")
        paths = hot_keys.lookup(pointers.toDF("id", "via"), path_suffixes, "via").drop(
            "via"
        )
    leader_expr = f"if({priority_expr('last')} < {priority_expr('next')}, last, next)"
    return paths.selectExpr("id", f"{leader_expr} AS leader")
