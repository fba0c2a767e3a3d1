"""Adjacency lists and common neighbours in the multigraph of input pairs.

Every row is an edge, regardless of its label, and adds each endpoint to the other's adjacency list.
Duplicate and reversed rows produce duplicate entries, and a self-loop adds its id to its own list
twice.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import signatures
from citeweave.functions.expressions import bind_once, total
from citeweave.operators.copies import deduplicate_with_counts, apply_to_distinct_rows
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_endpoint,
    join_on_both_endpoints,
    distinct_pairs,
)
from citeweave.operators.sets import MAX_BROADCAST_BYTES, PackedSets
from citeweave.runtime.sizes import estimate_size_bytes
from citeweave.runtime.skew import HotKeys, salted_join
from citeweave.runtime.workspace import materialize

EXPLODE_MEMBERS_EXPR = "inline_outer(arrays_zip(members, weights))"
MIN_WEIGHT_EXPR = "least(coalesce(weight, 0), coalesce(hub_weight, 0))"


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return two ``id, neighbour`` rows per edge, one for each direction."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (id, neighbour)")


def neighbour_counts(edges: DataFrame, direction: str = "either") -> DataFrame:
    """Return adjacency lists as ``id, neighbour, edge_count`` rows, which scale to any degree.

    ``direction`` is ``out`` for successors, ``in`` for predecessors, or ``either`` for both.
    """
    arcs_by_direction = {
        "out": edges.select("src", "dst"),
        "in": edges.select("dst", "src"),
        "either": symmetrize_edges(edges),
    }
    if direction not in arcs_by_direction:
        raise ValueError(
            f"direction must be one of {', '.join(arcs_by_direction)}, got {direction!r}"
        )
    arcs = arcs_by_direction[direction].toDF("id", "neighbour")
    return arcs.groupBy("id", "neighbour").agg(F.count("*").alias("edge_count"))


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """Return each vertex's degree and full sorted adjacency list, for export.

    A hub's list is range-partitioned and sorted in parallel, so the final task only concatenates
    sorted arrays. The list must still fit in a single row. Nothing else in the library reads this
    format, and ``neighbour_counts`` provides the same data without the size limit.
    """
    counts = neighbour_counts(edges)
    is_hub = F.col("id").isin(list(HotKeys.find(edges, *ENDPOINT_COLUMNS).ids))
    hub_ranges = counts.filter(is_hub).repartitionByRange("id", "neighbour")
    hub_lists = (
        _collect_sorted_neighbours(
            hub_ranges.withColumn("range_id", F.spark_partition_id()), "id", "range_id"
        )
        .groupBy("id")
        .agg(
            F.sum("degree"),
            F.expr(
                "flatten(sort_array(collect_list((range_id, neighbours))).neighbours)"
            ),
        )
    )
    return _collect_sorted_neighbours(counts.filter(~is_hub), "id").union(hub_lists)


def neighbour_multisets(edges: DataFrame) -> PackedSets:
    """Return each vertex's neighbours, weighted by edge multiplicity.

    ``edges`` should be cheap to scan. If any edge has too many duplicates for one task, all edges
    are pre-aggregated.
    """
    canonical_edges = edges.select(
        F.least(*ENDPOINT_COLUMNS).alias("low"),
        F.greatest(*ENDPOINT_COLUMNS).alias("high"),
    )
    _, has_hot_edge = HotKeys.find_with_copies(canonical_edges)
    input_edges = (
        materialize(deduplicate_with_counts(canonical_edges))
        if has_hot_edge
        else canonical_edges
    )
    weight_expr = "copies AS weight" if has_hot_edge else "1 AS weight"
    symmetrize_expr = "stack(2, low, high, high, low) AS (id, member)"
    return PackedSets.tally(input_edges.selectExpr(symmetrize_expr, weight_expr))


def count_common_neighbours(
    pairs: DataFrame, neighbours: PackedSets, hot_keys: HotKeys
) -> DataFrame:
    """Add ``common_neighbours``, the adjacency multiset intersection size, to distinct pairs."""
    non_hub_pairs, hub_pairs = neighbours.divide(pairs, hot_keys)
    non_hub_counts = _count_in_unsharded_lists(
        non_hub_pairs, unsharded_adjacency_lists(neighbours), hot_keys
    )
    return non_hub_counts.unionByName(
        count_hub_common_neighbours(hub_pairs, neighbours, hot_keys)
    )


def unsharded_adjacency_lists(neighbours: PackedSets) -> DataFrame:
    """Return ``id, members, weights`` for each adjacency list that fits in a single row."""
    return neighbours.chunks.filter("NOT sharded").select("id", "members", "weights")


def count_hub_common_neighbours(
    pairs: DataFrame,
    neighbours: PackedSets,
    hot_keys: HotKeys,
    whole_graph: bool = False,
) -> DataFrame:
    """Like ``count_common_neighbours``, for pairs where at least one endpoint has a sharded list.

    The shorter list's members are looked up in the longer one. A vertex appears in as many lists as
    it has neighbours, so a join key can be hot only if the list's owner and the member are both hubs.

    Set ``whole_graph`` when there are about as many pairs as edges and ``neighbours`` covers every
    vertex. Only members that are hubs themselves are then looked up. Non-hub members are counted
    from their own adjacency lists, which takes one shuffle instead of the two a lookup needs.
    """
    src_is_shorter = "coalesce(size_from, 0) <= coalesce(size_to, 0)"
    with_sizes = join_on_both_endpoints(
        pairs, neighbours.large.drop("shards"), hot_keys, "left"
    )
    shorter_expr = f"if({src_is_shorter}, src, dst) AS id"
    longer_expr = "if(id = src, dst, src) AS hub"
    both_sharded = F.expr("size_from IS NOT NULL AND size_to IS NOT NULL")
    one_hub_pairs, two_hub_pairs = (
        with_sizes.filter(condition).selectExpr(*pairs.columns, shorter_expr)
        for condition in (~both_sharded, both_sharded)
    )
    shards = neighbours.chunks.filter("sharded")
    huge_keys = neighbours.huge
    replicated_pairs = huge_keys.repeat(two_hub_pairs, "id", "_part")
    salted_shards = huge_keys.split(shards, "id", "_part")
    join_keys = ["id", "_part"] if huge_keys.ids else ["id"]
    # A huge list is never the shorter side of many pairs, and is too large to replicate per salt.
    with_shards = salted_join(
        replicated_pairs,
        salted_shards,
        join_keys,
        "left",
        (hot_keys - huge_keys).parts("id"),
    )
    # Join unsharded lists the same way as for non-hub pairs, so that Spark reuses the shuffle.
    with_unsharded = hot_keys.lookup(
        one_hub_pairs, unsharded_adjacency_lists(neighbours), "id", "left"
    )
    with_members = with_unsharded.unionByName(
        with_shards.select(*with_unsharded.columns)
    )
    # Preserve a pair with a missing list as one null-weight lookup, keyed by its own id.
    probes = with_members.selectExpr(
        "*", f"{EXPLODE_MEMBERS_EXPR} AS (member, weight)"
    ).selectExpr(
        *pairs.columns, longer_expr, "coalesce(member, id) AS member", "weight"
    )
    probe_hubs_only = (
        whole_graph and estimate_size_bytes(neighbours.large) <= MAX_BROADCAST_BYTES
    )
    if probe_hubs_only:
        probes = _filter_to_hubs(probes, neighbours, "member")
    hub_members = shards.selectExpr(
        "id AS hub", f"{EXPLODE_MEMBERS_EXPR} AS (member, hub_weight)"
    )
    # Force a sort-merge join: the planner cannot see the exploded row count and might broadcast.
    joined = (hot_keys | huge_keys).lookup(
        probes, hub_members.hint("merge"), ["hub", "member"], "left"
    )
    partial_counts = joined.selectExpr(*pairs.columns, f"{MIN_WEIGHT_EXPR} AS _shared")
    if probe_hubs_only:
        oriented_pairs = with_sizes.selectExpr(*pairs.columns, shorter_expr).selectExpr(
            "*", longer_expr
        )
        non_hub_counts = hot_keys.lookup(
            oriented_pairs, _count_shared_non_hubs(neighbours), ["id", "hub"], "left"
        )
        partial_counts = partial_counts.filter("_shared > 0").unionByName(
            non_hub_counts.select(*partial_counts.columns)
        )
    return partial_counts.groupBy(*pairs.columns).agg(
        total("_shared").alias("common_neighbours")
    )


def with_common_neighbours(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``common_neighbours`` in the multigraph of ``edges`` to every row of ``pairs``."""
    neighbours = neighbour_multisets(edges)
    return apply_to_distinct_rows(
        pairs, lambda df, hot_keys: count_common_neighbours(df, neighbours, hot_keys)
    )


def list_common_neighbours(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per row of ``pairs`` and common neighbour of its endpoints.

    A pair with no common neighbour keeps one row with a null neighbour. Joining the full lists onto
    the pairs instead would duplicate a hub's list for every pair that contains it.
    """
    neighbours = neighbour_multisets(edges)

    def join_common_neighbours(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        matched = neighbours.list_shared(df, hot_keys)
        matched = materialize(
            matched.toDF(*df.columns, "neighbour", "count_from", "count_to")
        )
        unmatched = df.join(
            distinct_pairs(matched), list(ENDPOINT_COLUMNS), "left_anti"
        )
        return matched.unionByName(unmatched, allowMissingColumns=True)

    return apply_to_distinct_rows(pairs, join_common_neighbours)


def _filter_to_hubs(df: DataFrame, neighbours: PackedSets, key: str) -> DataFrame:
    return df.join(
        F.broadcast(neighbours.large.selectExpr(f"id AS {key}")), key, "left_semi"
    )


def _count_shared_non_hubs(neighbours: PackedSets) -> DataFrame:
    """Return ``id, hub, _shared``: the weighted count of their common non-hub neighbours.

    Adjacency is symmetric, so a common neighbour's own list holds its weight in both of theirs.
    """
    entries = unsharded_adjacency_lists(neighbours).selectExpr(
        "*", f"{EXPLODE_MEMBERS_EXPR} AS (hub, hub_weight)"
    )
    return (
        _filter_to_hubs(entries.drop("id"), neighbours, "hub")
        .selectExpr("hub", "hub_weight", f"{EXPLODE_MEMBERS_EXPR} AS (id, weight)")
        .groupBy("id", "hub")
        .agg(F.expr(f"sum({MIN_WEIGHT_EXPR}) AS _shared"))
    )


def _count_in_unsharded_lists(
    pairs: DataFrame, adjacency_lists: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Prefilter the members of ``src`` by the signature of ``dst``, then count exact matches."""
    list_signatures = adjacency_lists.select(
        "id", signatures.signature("members").alias("signature")
    )
    with_dst_signature = join_on_endpoint(
        pairs, list_signatures, "dst", hot_keys, "left"
    )
    filter_by_signature = partial(
        signatures.admitted, "members_from", words=F.col("signature_to")
    )
    candidate_weights = signatures.select_member_weights(
        "sent", "members_from", "weights_from"
    )
    with_candidates = (
        join_on_endpoint(with_dst_signature, adjacency_lists, "src", hot_keys, "left")
        .withColumn(
            "sent",
            bind_once(
                signatures.item_bit_masks("members_from"),
                lambda masks: filter_by_signature(masks),
            ),
        )
        .select(*pairs.columns, candidate_weights.alias("sent_weights"), "sent")
    )
    intersection_size = signatures.weighted_intersection_size(
        "sent", "sent_weights", "members_to", "weights_to"
    )
    with_dst_members = join_on_endpoint(
        with_candidates, adjacency_lists, "dst", hot_keys, "left"
    )
    return with_dst_members.select(
        *pairs.columns, intersection_size.alias("common_neighbours")
    )


def _collect_sorted_neighbours(counts: DataFrame, *keys: str) -> DataFrame:
    sorted_runs = "sort_array(collect_list((neighbour, edge_count)))"
    expanded_runs = f"transform({sorted_runs}, run -> array_repeat(run.neighbour, int(run.edge_count)))"
    return counts.groupBy(*keys).agg(
        F.sum("edge_count").alias("degree"),
        F.expr(f"flatten({expanded_runs}) AS neighbours"),
    )
