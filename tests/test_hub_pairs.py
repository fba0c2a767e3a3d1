"""Test common neighbour counts for pairs with a hub endpoint in full-graph jobs."""

import random
from collections import Counter, defaultdict

import pytest

from citeweave.operators.features import Featurizer, link_features
from citeweave.sources.tables import LABELED_PAIRS_SCHEMA, create_local_df
from tests.support import rows_of, session_settings, measure_shuffle_bytes
from tests.test_pair_shuffles import CLUSTER_LIKE_SETTINGS, make_blank_papers_df


@pytest.mark.usefixtures("tight_limits")
def test_common_neighbours_are_exact_for_adjacent_hubs_duplicates_and_self_loops(spark):
    rng = random.Random(0)
    edges = [
        (rng.randrange(60), rng.randrange(bound), i % 2)
        for bound in (4, 60)
        for i in range(60)
    ]
    edges += [
        (0, 1, 1),
        (1, 0, 0),
        (0, 0, 1),
        (60, 60, 1),
        (0, 60, 1),
        (0, 60, 1),
        (61, 2, 1),
    ]
    adjacency = defaultdict(Counter)
    for src, dst, _ in edges:
        adjacency[src][dst] += 1
        adjacency[dst][src] += 1
    expected = Counter(
        (*edge, (adjacency[edge[0]] & adjacency[edge[1]]).total()) for edge in edges
    )
    df = link_features(
        create_local_df(spark, edges, LABELED_PAIRS_SCHEMA),
        make_blank_papers_df(spark, 62),
    )
    assert rows_of(df.select("src", "dst", "label", "common_neighbours")) == expected


def test_full_graph_job_shuffles_less_than_per_pair_lookups(spark):
    hub_edges = spark.range(4_000).selectExpr(
        "id % 1000 + 4 AS src", "id div 1000 AS dst"
    )
    other_edges = spark.range(6_000).selectExpr(
        "id % 1000 + 4", "pmod(xxhash64(id), 1000) + 4"
    )
    edges = hub_edges.union(other_edges)
    papers = make_blank_papers_df(spark, 1_004)
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        lookup_df = Featurizer.prepare(papers, edges).features(edges)
        shuffle_bytes = measure_shuffle_bytes(
            spark, link_features(edges, papers).toArrow
        )
        assert shuffle_bytes / measure_shuffle_bytes(spark, lookup_df.toArrow) < 0.8
