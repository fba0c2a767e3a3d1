"""Rooted PageRank of given pairs, estimated by weighted random walks that split and merge."""

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.expressions import uniform
from citeweave.graph.structure import Graph
from citeweave.operators.pairs import ENDPOINT_COLUMNS, distinct_pairs
from citeweave.operators.sets import PackedSets
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import IterationState, materialize

STEPS_PER_CHECKPOINT = 6

# Below this degree a single walk contributes a large score, so proportionally more walks are kept.
SPARSE_DEGREE = 8


def rooted_pagerank(
    pairs: DataFrame,
    graph: Graph,
    restart: float = 0.15,
    walks: int = 96,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate, per distinct pair, the share of time a walk restarting at ``src`` spends at ``dst``.

    A pair's walks are batched into weighted particles. A particle splits evenly among as many
    neighbours as it has walks, and particles at the same vertex merge. A particle contributes its
    probability of moving to ``dst``, which has much lower variance than counting actual visits.

    A pair starts with ``walks`` walks, whose number decays as they restart. A particle left with a
    fraction of a walk survives with that probability and is reweighted by its inverse (Russian
    roulette), which keeps the estimate unbiased. A pair thus costs about ``walks / restart`` rows
    in total.

    Particles are also pruned, at a hub or after many steps, once their combined contribution to the
    score is bounded by ``tolerance``.
    """
    if not (0 < restart < 1 and 0 < tolerance < 1) or walks < 1:
        raise ValueError(
            "expected a restart and a tolerance between 0 and 1, and at least 1 walk"
        )
    hot_keys = HotKeys.find(pairs, *ENDPOINT_COLUMNS, growth=walks)
    pair_degrees = materialize(graph.with_degrees(distinct_pairs(pairs), hot_keys))
    partial_scores = [pair_degrees.selectExpr(*ENDPOINT_COLUMNS, "0D AS score")]
    particles = pair_degrees.filter("least(degree_from, degree_to) > 0").selectExpr(
        *ENDPOINT_COLUMNS,
        "degree_to",
        "src AS id",
        "1D AS weight",
        f"if(src = dst, {restart}D, 0) AS score",
    )
    checkpoint = IterationState()
    max_steps = math.ceil(math.log(tolerance / 2, 1 - restart))
    for completed_steps in range(0, max_steps, STEPS_PER_CHECKPOINT):
        for step in range(
            completed_steps + 1,
            min(completed_steps + STEPS_PER_CHECKPOINT, max_steps) + 1,
        ):
            particles = _advance_walks(
                particles, graph, hot_keys, walks, step, restart, tolerance
            )
        state = checkpoint.store(particles)
        batch_scores = (
            state.filter("score > 0")
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.sum("score").alias("score"))
        )
        partial_scores.append(materialize(batch_scores))
        particles = state.filter("weight > 0")
        if particles.isEmpty():
            break
    score = F.expr("least(sum(score), 1) AS score")
    return (
        functools.reduce(DataFrame.union, partial_scores)
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(score)
    )


def _advance_walks(
    particles: DataFrame,
    graph: Graph,
    hot_keys: HotKeys,
    walks: int,
    step: int,
    restart: float,
    tolerance: float,
) -> DataFrame:
    """Advance every particle by one step, using a single shuffle.

    Scores accumulate in a zero-weight row at ``src``. At a hub, a particle first splits among the
    shards, weighted by their sizes.
    """
    survival_prob = (1 - restart) ** (step - 1)
    # Walks are reversible, so a particle with weight w per edge adds at most w per edge of dst.
    is_significant = f"score > 0 OR size IS NULL OR degree_to * {survival_prob}D > size * {tolerance / 2}D"
    num_splits_expr = f"int(least(coalesce(shards, 1), greatest(rint(weight * {walks * survival_prob}D), 1)))"
    sharded_particles = (
        (hot_keys | graph.hubs)
        .lookup(particles, graph.neighbours.large, "id", "left")
        .filter(is_significant)
        .withColumns(
            {
                "ways": F.expr(num_splits_expr),
                "draw": _draw_uniform(step, "id", "weight"),
            }
        )
        .withColumn("way", F.expr("explode(sequence(0, ways - 1))"))
        .selectExpr(
            *ENDPOINT_COLUMNS,
            "degree_to",
            "id",
            "bigint((way + draw) / ways * coalesce(shards, 0)) AS shard",
            "float(weight / ways) AS weight",
            "score / ways AS score",
        )
    )
    keep_rate_expr = (
        f"least({survival_prob}D * greatest({SPARSE_DEGREE} / degree, 1), 1)"
    )
    contribution_expr = f"if(array_contains(members, dst), {restart * survival_prob * (1 - restart)}D * per_edge, 0)"
    neighbour_index_expr = "int((way + draw) / ways * size(members))"
    return (
        _with_neighbours(sharded_particles, graph.neighbours, hot_keys)
        .withColumn("per_edge", F.expr("weight * shards / degree"))
        .withColumn(
            "share", F.expr(f"per_edge * size(members) * {walks} * {keep_rate_expr}")
        )
        .withColumns(
            {
                "score": F.expr(f"score + {contribution_expr}"),
                "ways": F.expr(
                    "if(share < 1, share, least(rint(share), size(members)))"
                ),
                "draw": _draw_uniform(step, "id", "shard"),
            }
        )
        .withColumn("way", F.expr("explode(sequence(-1, int(ceil(ways - draw)) - 1))"))
        .filter("way >= 0 OR score > 0")
        .selectExpr(
            *ENDPOINT_COLUMNS,
            "degree_to",
            f"if(way < 0, src, members[least({neighbour_index_expr}, size(members) - 1)]) AS id",
            "float(if(way < 0, 0, per_edge * size(members) / ways)) AS weight",
            "if(way < 0, score, 0) AS score",
        )
    )


def _with_neighbours(
    particles: DataFrame, neighbours: PackedSets, hot_keys: HotKeys
) -> DataFrame:
    """Aggregate each pair's particles by ``id`` and ``shard``, and join that shard's members."""
    # Particles at a huge set are already spread across its shards, so they need no salting.
    keys_to_salt = hot_keys - neighbours.huge
    chunks = neighbours.chunks_with(neighbours.large, "left").selectExpr(
        "id",
        "if(sharded, slot, 0) AS shard",
        "members",
        "coalesce(size, size(members)) AS degree",
        "coalesce(shards, 1) AS shards",
    )
    join_keys = ["id", "shard"]
    if keys_to_salt.ids:
        particles = particles.withColumn(
            "salt", F.pmod(F.hash(*ENDPOINT_COLUMNS), keys_to_salt.parts("id"))
        )
        join_keys.append("salt")
    return (
        particles.repartition(*join_keys)
        .groupBy(*join_keys, *ENDPOINT_COLUMNS, "degree_to")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "score")))
        .join(keys_to_salt.repeat(chunks, "id", "salt").hint("merge"), join_keys)
    )


def _draw_uniform(step: int, *seed_columns: str) -> Column:
    return uniform(*ENDPOINT_COLUMNS, *seed_columns, F.expr(f"'{step}'"))
