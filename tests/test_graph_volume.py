"""Test per-edge shuffle volume of triangle counts and PageRank, and their join via the profiles."""

import random

import pytest

from citeweave.graph.pagerank import pagerank
from citeweave.graph.triangles import triangle_counts
from citeweave.operators.features import labeled_examples
from citeweave.operators.pairs import NO_HOT_KEYS, join_on_both_endpoints
from citeweave.runtime import settings
from citeweave.sources.tables import Tables
from tests.awkward_data import write_tables
from tests.support import (
    assert_matches_sql,
    rows_of,
    session_settings,
    measure_shuffle_bytes,
)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}
PAIR_COUNT = 20_000


def generate_random_graph(spark, folder, num_vertices):
    """Write synthetic edges between random vertex ids and return the tables."""
    rng = random.Random(0)
    ids = [rng.getrandbits(62) for _ in range(num_vertices)]
    pairs = [(*rng.sample(ids, 2), 1) for _ in range(PAIR_COUNT)]
    return Tables(spark, write_tables(folder, labeled_pairs=pairs))


def test_triangle_counts_shuffle_only_higher_ranked_successors(spark, tmp_path):
    pairs = generate_random_graph(spark, tmp_path, 1_000).labeled_pairs
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "128",
    }
    with session_settings(spark, conf):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: triangle_counts(pairs).toArrow()
        )
    assert shuffle_bytes / PAIR_COUNT < 210


def test_triangles_across_sharded_and_unsharded_lists_are_counted_once(spark, tmp_path):
    tables = generate_random_graph(spark, tmp_path, 1_000)
    with session_settings(spark, {settings.CHUNK_SIZE_CONF: "20"}):
        assert_matches_sql(
            triangle_counts(tables.labeled_pairs), tables.folder, "triangle_counts"
        )


def test_pagerank_shuffles_only_residual_rank(spark, tmp_path):
    pairs = generate_random_graph(spark, tmp_path, 5_000).labeled_pairs.filter(
        "src < dst"
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: pagerank(pairs, damping=0.3).toArrow()
        )
    assert shuffle_bytes / PAIR_COUNT < 100


@pytest.mark.usefixtures("tight_limits")
def test_vertex_attributes_joined_via_profiles_match_separate_join(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    inputs = (tables.labeled_pairs, tables.papers)
    attrs_df = (
        tables.papers.filter("id % 3 <> 0")
        .selectExpr("id", "id % 7 AS fact")
        .distinct()
    )
    actual_df = labeled_examples(*inputs, facts=attrs_df)
    expected_df = join_on_both_endpoints(
        labeled_examples(*inputs), attrs_df, NO_HOT_KEYS, "left"
    )
    actual_rows = rows_of(actual_df)
    assert actual_df.columns == expected_df.columns
    assert actual_rows and actual_rows == rows_of(expected_df)
