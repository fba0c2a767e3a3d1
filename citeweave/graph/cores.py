"""K-core decomposition by iterating h-indices to a fixed point (Montresor et al., 2013)."""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from citeweave.graph.components import connected_components
from citeweave.graph.structure import Graph
from citeweave.operators.pairs import ENDPOINT_COLUMNS, join_on_both_endpoints
from citeweave.runtime.sizes import estimate_task_count
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import IterationState, materialize
from citeweave.sources.tables import create_local_df

INITIAL_STEPS = 6
STEPS_PER_PEELING = 2
PEELINGS_PER_COLLAPSE = 3


def core_numbers(graph: Graph, block_rows: int = 4_000_000) -> DataFrame:
    """Compute the exact core number of every vertex and return ``id, degree, core_number``.

    A vertex's upper bound starts at its degree and decreases to the largest k such that k
    neighbours have a bound of at least k. A decrease propagates only one hop per step, and cascades
    get longer as the graph grows. Cascades run through vertices with equal bounds, so these are
    peeled in blocks of at most about ``block_rows`` edges and vertices, with each cascade fully
    resolved within its block. If a bound spans multiple blocks, whole chains are also lowered
    periodically.
    """
    if block_rows < 1:
        raise ValueError(f"a block must hold at least 1 row, got {block_rows}")
    bounds = graph.degrees.toDF("id", "bound")
    bounds_state = IterationState()
    edge_bounds_state = IterationState()
    support_state = IterationState()
    for iteration in itertools.count(1):
        for _ in range(INITIAL_STEPS if iteration == 1 else STEPS_PER_PEELING):
            bounds = _h_indices(graph, bounds)
        bounds = bounds_state.store(bounds)
        edge_bounds = edge_bounds_state.store(
            join_on_both_endpoints(graph.edges, bounds, graph.hubs)
        )
        support = support_state.store(_compute_support(edge_bounds))
        # Safe to collect: there are fewer than 2 * sqrt(edge count) distinct bounds.
        unconverged_levels = (
            support.groupBy("bound")
            .agg(
                F.expr(f"ceil(sum(1 + peers / 2) / {block_rows})"),
                F.expr("min(spare) AS spare"),
            )
            .filter("spare < 0")
            .drop("spare")
            .collect()
        )
        if not unconverged_levels:
            return graph.degrees.join(
                bounds.selectExpr("id", "int(bound) AS core_number"), "id"
            )
        block_counts = create_local_df(
            bounds.sparkSession, unconverged_levels, "bound bigint, blocks bigint"
        )
        bounds = bounds.join(
            _peel_vertices(edge_bounds, support, block_counts), "id", "left"
        ).selectExpr("id", "bound - coalesce(fall, 0) AS bound")
        if iteration % PEELINGS_PER_COLLAPSE == 0 and any(
            num_blocks > 1 for _, num_blocks in unconverged_levels
        ):
            bounds = _collapse_chains(graph, bounds_state.store(bounds))


def _compute_support(ends: DataFrame) -> DataFrame:
    """Count each vertex's equal-bound neighbours (``peers``) and surplus support (``spare``)."""
    stack_expr = "stack(2, src, bound_from, bound_to, dst, bound_to, bound_from) AS (id, bound, other)"
    return (
        ends.selectExpr(stack_expr)
        .groupBy("id", "bound")
        .agg(
            F.expr("count_if(other >= bound) - bound AS spare"),
            F.expr("count_if(other = bound) AS peers"),
        )
    )


def _peel_vertices(
    ends: DataFrame, support: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Return ``id, fall`` for vertices whose bound must drop even if no other block changes."""

    def peel_block(vertices: pa.Table, edges: pa.Table) -> pa.Table:
        vertices = vertices.sort_by("id")
        ids = vertices["id"].to_numpy()
        slack = vertices["spare"].to_numpy().copy()
        src, dst = (
            np.searchsorted(ids, edges[col].to_numpy()).astype(np.int32)
            for col in ENDPOINT_COLUMNS
        )
        sources = np.concatenate([src, dst])
        targets = np.concatenate([dst, src])[np.argsort(sources)]
        degrees = np.bincount(sources, minlength=len(ids))
        end_offsets = np.cumsum(degrees)
        frontier = np.flatnonzero(slack < 0)
        while len(frontier):
            sizes = degrees[frontier]
            arc_indices = np.repeat(
                end_offsets[frontier] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            neighbours, decrements = np.unique(targets[arc_indices], return_counts=True)
            frontier = neighbours[
                (slack[neighbours] >= 0) & (slack[neighbours] < decrements)
            ]
            slack[neighbours] -= decrements
        return pa.table({"id": ids[slack < 0]})

    def group_by_block(df: DataFrame, *id_cols: str) -> GroupedData:
        block_ids = [F.expr(f"pmod(xxhash64({col}), blocks)") for col in id_cols]
        same_block_df = df.join(F.broadcast(block_counts), "bound").filter(
            block_ids[0] == block_ids[-1]
        )
        keyed_df = same_block_df.select(*df.columns, block_ids[0].alias("block"))
        return keyed_df.repartition(
            estimate_task_count(ends), "bound", "block"
        ).groupBy("bound", "block")

    equal_bound_edges = ends.filter("bound_from = bound_to").selectExpr(
        *ENDPOINT_COLUMNS, "bound_from AS bound"
    )
    cogrouped = group_by_block(support.drop("peers"), "id").cogroup(
        group_by_block(equal_bound_edges, *ENDPOINT_COLUMNS)
    )
    return cogrouped.applyInArrow(peel_block, "id bigint").withColumn("fall", F.lit(1))


def _h_indices(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Compute the h-index of each vertex's neighbour bounds.

    Neighbours are counted per bound before the shuffle, so a hub's adjacency list is never sorted.
    """
    return (
        graph.from_neighbours(bounds)
        .groupBy("id", "bound")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY id ORDER BY bound DESC) AS as_high"
        )
        .groupBy("id")
        .agg(F.expr("max(least(bound, as_high)) AS bound"))
    )


def _collapse_chains(graph: Graph, bounds: DataFrame) -> DataFrame:
    """Decrement the bounds of every chain that contains a vertex with insufficient support.

    A chain is a connected component of vertices with equal bounds and no surplus support.
    """
    arc_bounds = join_on_both_endpoints(
        graph.arcs.toDF(*ENDPOINT_COLUMNS), bounds, graph.hubs
    )
    critical_vertices = materialize(
        arc_bounds.groupBy(F.col("src").alias("id"), F.col("bound_from").alias("bound"))
        .agg(F.expr("count_if(bound_to >= bound_from) AS support"))
        .filter("support <= bound")
    )
    chain_edges = join_on_both_endpoints(
        graph.edges, critical_vertices, graph.hubs
    ).filter("bound_from = bound_to")
    chains = materialize(
        connected_components(Graph(materialize(chain_edges.select(*ENDPOINT_COLUMNS))))
    )
    unsupported_chains = (
        chains.join(critical_vertices.filter("support < bound"), "id")
        .select("component")
        .distinct()
    )
    vertices_to_decrement = HotKeys.find(chains, "component").lookup(
        chains, unsupported_chains, "component"
    )
    return bounds.join(vertices_to_decrement, "id", "left").selectExpr(
        "id", "bound - int(component IS NOT NULL) AS bound"
    )
