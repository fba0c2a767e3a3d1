"""Test that adjacency lists are sharded by estimated size without losing edges."""

from functools import partial

from citeweave.graph.multigraph import (
    symmetrize_edges,
    neighbour_counts,
    neighbour_multisets,
)
from tests.support import rows_of, measure_shuffle_bytes


def test_building_adjacency_lists_shuffles_edges_once(spark):
    edges = spark.range(60_000).selectExpr(
        "xxhash64(id) AS src", "xxhash64(id + 1, 1) AS dst"
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, symmetrize_edges(edges).repartition("id").toArrow
    )
    assert (
        measure_shuffle_bytes(spark, partial(neighbour_multisets, edges))
        / baseline_bytes
        < 1.5
    )


def test_adjacency_lists_near_chunk_size_keep_all_members(spark):
    edges = spark.range(150, 450, 5).selectExpr(
        "-id AS src", "explode(sequence(1, id)) AS dst"
    )
    adjacency = neighbour_multisets(edges)
    entries = adjacency.chunks.selectExpr("id", "inline(arrays_zip(members, weights))")
    assert rows_of(entries) == rows_of(neighbour_counts(edges))
    sharded_ids = rows_of(adjacency.chunks.filter("sharded").select("id").distinct())
    assert sharded_ids and sharded_ids == rows_of(adjacency.large.select("id"))
