"""PageRank of the citation graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.graph.structure import citation_links
from citeweave.runtime import settings
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import IterationState, materialize

STEPS_PER_CHECKPOINT = 8

# Use a shuffled hash join up to this many ranks per partition, and a sort-merge join above it.
MAX_HASH_JOIN_RANKS = 1_000_000


def pagerank(
    pairs: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return ``id, pagerank`` for every link endpoint. The values sum to the number of vertices.

    Every vertex starts with a rank of 1 and propagates a damped share of what it receives to the
    vertices it cites. Rank received but not yet propagated is its residual. Only vertices with a
    residual above a threshold are active in an iteration, which makes late iterations cheap.
    Redistributing the rank of dangling vertices uniformly only scales the solution, so it is applied
    as a final normalisation. ``tolerance`` bounds the relative error of each value.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("damping and tolerance must lie between 0 and 1")
    links = materialize(citation_links(pairs).toDF("id", "cited"))
    state = materialize(
        links.selectExpr("stack(2, id, 1, cited, 0) AS (id, outgoing)")
        .groupBy("id")
        .agg(F.sum("outgoing").alias("out_degree"))
        .selectExpr("*", "1D AS rank", "1D AS residual")
    )
    out_degrees = state.select("id", "out_degree")
    hot_keys = HotKeys.from_counts(out_degrees, of=links)
    weighted_links = materialize(
        hot_keys.lookup(links, out_degrees, "id").selectExpr(
            "id", "cited", f"{damping}D / out_degree AS share"
        )
    )
    num_vertices = state.count()
    checkpoint = IterationState()
    threshold = _residual_threshold(num_vertices, damping, tolerance)
    fits_in_memory = (
        num_vertices
        <= MAX_HASH_JOIN_RANKS * settings.get_shuffle_partitions(pairs.sparkSession)
    )
    join_hint = "shuffle_hash" if fits_in_memory else "merge"
    not_converged, mean_rank = True, None
    while not_converged:
        next_state = _propagate_residuals(
            state.drop("out_degree"),
            weighted_links,
            hot_keys,
            f"{threshold} / 10",
            join_hint,
        )
        state = checkpoint.store(next_state)
        not_converged, mean_rank = state.selectExpr(
            f"any(residual > {threshold})", "avg(rank)"
        ).first()
    return state.select("id", (F.col("rank") / (mean_rank or 1.0)).alias("pagerank"))


def _residual_threshold(num_vertices: int, damping: float, tolerance: float) -> str:
    """Return a SQL expression for the per-vertex residual that keeps the error within tolerance.

    Residuals up to a constant c can add at most c times any true rank. Residuals up to a fraction s
    of their vertex's rank can add s times that rank per step, until damping makes them negligible.
    Combining the absolute and relative terms keeps a hub, whose residual is as large as its rank
    suggests, from delaying convergence.
    """
    horizon = math.log(0.05 * tolerance * (1 - damping) / max(num_vertices, 1), damping)
    return f"({0.7 * tolerance}D + {0.25 * tolerance / horizon}D * rank)"


def _propagate_residuals(
    state: DataFrame,
    weighted_links: DataFrame,
    hot_keys: HotKeys,
    threshold: str,
    join_hint: str,
) -> DataFrame:
    """Propagate residuals above ``threshold`` several hops, updating each rank they reach."""
    is_active = f"residual > {threshold}"
    frontier = state.filter(is_active).select("id", "residual")
    contributions = state.selectExpr(
        "id", "rank", f"if({is_active}, 0, residual) AS residual"
    )

    # Each join would push these null filters into the previous step. Applying them up front lets
    # the next step and the rank update reuse one shuffle, and all steps reuse the links' shuffle.
    links = weighted_links.filter("id IS NOT NULL AND cited IS NOT NULL")
    for residual_expr in ["0D"] * (STEPS_PER_CHECKPOINT - 1) + ["residual"]:
        frontier = (
            hot_keys.lookup(links, frontier.hint(join_hint), "id")
            .groupBy(F.col("cited").alias("id"))
            .agg(F.expr("sum(residual * share) AS residual"))
        )
        contributions = contributions.union(
            frontier.selectExpr("id", "residual AS rank", residual_expr)
        )
    return contributions.groupBy("id").sum("rank", "residual").toDF(*state.columns)
