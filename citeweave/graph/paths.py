"""Exact short-walk counts and shortest-path distances between given pairs.

A walk of length n is one step from the lower-degree endpoint followed by a walk of length n - 1.
Subproblems are deduplicated across pairs, and a hub is expanded only when the other endpoint is an
even larger hub. Walks through hubs are still all counted.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.graph.structure import Graph
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_both_endpoints,
    distinct_pairs,
)
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize


def count_walks(
    pairs: DataFrame, graph: Graph, length: int, hot_keys: HotKeys
) -> DataFrame:
    """Return ``src, dst, walks`` for the distinct pairs connected by a walk of ``length`` edges."""
    if length < 2:
        raise ValueError(f"the length of a walk must be at least 2, got {length}")
    if length == 2:
        common_neighbours = graph.neighbours.list_shared(pairs, hot_keys)
        return common_neighbours.groupBy(*ENDPOINT_COLUMNS).agg(
            F.count("*").alias("walks")
        )
    oriented_pairs = join_on_both_endpoints(pairs, graph.degrees, hot_keys).selectExpr(
        "src AS first",
        "dst AS last",
        "if(degree_from <= degree_to, src, dst) AS id",
        "if(degree_from <= degree_to, dst, src) AS other",
    )
    expanded_pairs = materialize(
        graph.neighbours.list_members(oriented_pairs, hot_keys).selectExpr(
            "first",
            "last",
            "least(member, other) AS src",
            "greatest(member, other) AS dst",
        )
    )
    hot_keys = HotKeys.find(expanded_pairs, *ENDPOINT_COLUMNS)
    subwalk_counts = count_walks(
        distinct_pairs(expanded_pairs), graph, length - 1, hot_keys
    )
    return (
        hot_keys.lookup(expanded_pairs, subwalk_counts, ENDPOINT_COLUMNS)
        .groupBy("first", "last")
        .sum("walks")
        .toDF(*ENDPOINT_COLUMNS, "walks")
    )


def katz_scores(
    pairs: DataFrame, graph: Graph, damping: float = 0.005, max_length: int = 3
) -> DataFrame:
    """Return each distinct pair's walk counts by length and their damped sum (Katz, 1953)."""
    hot_keys = HotKeys.find(pairs, *ENDPOINT_COLUMNS)
    pairs = distinct_pairs(pairs)
    counts = graph.with_linked(pairs).selectExpr(
        *ENDPOINT_COLUMNS, "bigint(linked) AS walks_1"
    )
    for length in range(2, max_length + 1):
        walks = count_walks(pairs, graph, length, hot_keys).toDF(
            *ENDPOINT_COLUMNS, f"walks_{length}"
        )
        counts = counts.join(walks, list(ENDPOINT_COLUMNS), "left")
    katz = sum(
        damping**length * F.col(f"walks_{length}")
        for length in range(1, max_length + 1)
    )
    return counts.fillna(0).withColumn("katz", katz)


def pair_distances(pairs: DataFrame, graph: Graph, max_distance: int = 4) -> DataFrame:
    """Return each distinct pair's shortest-path ``distance``, or null beyond ``max_distance``."""
    hot_keys = HotKeys.find(pairs, *ENDPOINT_COLUMNS)
    pending = materialize(
        graph.with_linked(distinct_pairs(pairs)).selectExpr(
            *ENDPOINT_COLUMNS,
            "CASE WHEN src = dst THEN 0 WHEN linked THEN 1 END AS distance",
        )
    )
    resolved_dfs = []
    for length in range(2, max_distance + 1):
        resolved_dfs.append(pending.filter("distance IS NOT NULL"))
        unresolved = pending.filter("distance IS NULL").select(*ENDPOINT_COLUMNS)
        reachable = count_walks(unresolved, graph, length, hot_keys).selectExpr(
            *ENDPOINT_COLUMNS, f"{length} distance"
        )
        pending = materialize(
            unresolved.join(reachable, list(ENDPOINT_COLUMNS), "left")
        )
    return reduce(DataFrame.union, resolved_dfs, pending)
