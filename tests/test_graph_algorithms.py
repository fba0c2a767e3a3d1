"""Test iterative and approximate graph algorithms against dense linear algebra references."""

import itertools
import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest

from citeweave.plans import network, unsupervised
from tests.awkward_data import write_tables
from tests.support import compute_roc_auc, run_reference_sql


@dataclass
class DenseGraph:
    folder: str
    ids: pd.Index
    cites: np.ndarray

    @classmethod
    def read(cls, folder):
        links = run_reference_sql(folder, "citation_links")
        ids = pd.Index(np.unique(links.to_numpy()))
        cites = np.zeros((len(ids), len(ids)))
        cites[ids.get_indexer(links.src), ids.get_indexer(links.dst)] = 1
        return cls(folder, ids, cites)

    @property
    def adjacent(self):
        return np.maximum(self.cites, self.cites.T)

    def components(self):
        labels, (src, dst) = self.ids.to_numpy().copy(), np.nonzero(self.adjacent)
        while (labels[src] != labels[dst]).any():
            np.minimum.at(labels, src, labels[dst])
        return pd.Series(labels, self.ids)

    def by_vertex(self, df):
        pdf = df.toPandas().set_index("id").sort_index()
        assert list(pdf.index) == list(self.ids)
        return pdf


@pytest.fixture(params=["sample", "dirty and split"])
def graph(request):
    if request.param == "sample":
        return DenseGraph.read(request.getfixturevalue("medium_dir"))
    request.getfixturevalue("tight_limits")
    return DenseGraph.read(request.getfixturevalue("awkward_dir"))


def assert_labeled_by_min_id(pdf, label_col):
    groups = pdf.index.to_series().groupby(pdf[label_col])
    assert (pdf[label_col] == groups.transform("min")).all()
    assert (pdf[f"{label_col}_size"] == groups.transform("size")).all()


def test_pagerank_is_within_one_percent(spark, graph):
    n = len(graph.ids)
    out_degrees = graph.cites.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degrees > 0, graph.cites / np.maximum(out_degrees, 1), 1 / n
    )
    exact = np.linalg.solve(np.eye(n) - 0.85 * transitions.T, np.full(n, 0.15))
    actual = graph.by_vertex(network.pagerank(spark, graph.folder)).pagerank
    np.testing.assert_allclose(actual, exact, rtol=0.01)
    assert actual.sum() == pytest.approx(n) and actual.min() >= 0.15


def test_pagerank_converges_on_graph_with_cycle(spark, tmp_path):
    folder = write_tables(tmp_path, labeled_pairs=[(1, 2, 1), (2, 1, 1), (3, 1, 1)])
    vertex_1_rank = (0.15 + 2 * 0.85 * 0.15) / (1 - 0.85**2)
    exact = {1: vertex_1_rank, 2: 0.15 + 0.85 * vertex_1_rank, 3: 0.15}
    assert dict(network.pagerank(spark, folder).collect()) == pytest.approx(
        exact, rel=0.01
    )


def test_connected_components_are_exact(spark, graph):
    actual = graph.by_vertex(network.link_components(spark, graph.folder))
    assert list(actual.component) == list(graph.components())
    assert_labeled_by_min_id(actual, "component")


def test_communities_have_high_modularity_and_stay_within_components(
    spark, graph, medium_dir
):
    actual = graph.by_vertex(network.link_communities(spark, graph.folder))
    assert_labeled_by_min_id(actual, "community")
    assert graph.components().groupby(actual.community).nunique().max() == 1
    degrees = graph.adjacent.sum(axis=1)
    labels = actual.community.to_numpy()
    modularity_matrix = graph.adjacent - np.outer(degrees, degrees) / degrees.sum()
    modularity = modularity_matrix[labels[:, None] == labels].sum() / degrees.sum()
    # The synthetic graph is random apart from one chain, so its community structure is weaker.
    assert modularity > (0.6 if graph.folder == medium_dir else 0.25)


def test_two_hop_reach_is_within_tolerance(spark, graph):
    actual = graph.by_vertex(network.approx_two_hop_reach(spark, graph.folder))
    exact = (graph.adjacent + graph.adjacent @ graph.adjacent > 0).sum(axis=1) - 1
    assert list(actual.degree) == list(graph.adjacent.sum(axis=1))
    assert (actual.reach >= actual.degree).all()
    assert (abs(actual.reach - exact) <= np.maximum(0.1 * exact, 2)).mean() >= 0.99


def compare_rooted_pagerank_to_exact(spark, graph):
    """Return the estimates with a ``close`` flag for those within tolerance of the exact value."""
    transitions = graph.adjacent / graph.adjacent.sum(axis=1, keepdims=True)
    visit_probs = 0.15 * np.linalg.inv(np.eye(len(graph.ids)) - 0.85 * transitions)
    actual = unsupervised.approx_rooted_pagerank(spark, graph.folder).toPandas()
    candidates = pd.read_parquet(f"{graph.folder}/candidate_pairs.parquet")
    assert sorted(zip(actual.src, actual.dst)) == sorted(
        set(zip(candidates.src, candidates.dst))
    )
    src = graph.ids.get_indexer(actual.src)
    dst = graph.ids.get_indexer(actual.dst)
    component = graph.components().to_numpy()
    connected = (src >= 0) & (dst >= 0) & (component[src] == component[dst])
    exact = np.where(connected, visit_probs[src, dst], 0)
    assert actual.score.between(0, 1).all() and (actual.score[~connected] == 0).all()
    return actual.assign(close=abs(actual.score - exact) <= 0.001 + exact / 4)


def test_rooted_pagerank_is_within_tolerance_and_zero_for_disconnected_pairs(
    spark, graph
):
    assert compare_rooted_pagerank_to_exact(spark, graph).close.mean() >= 0.9


def test_rooted_pagerank_is_within_tolerance_on_chains_and_trees(spark, tmp_path):
    subgraphs = {
        0: [(i, i + 1) for i in range(14)],
        100: [(i, i + 1) for i in range(39)],
        200: [((i - 1) // 2, i) for i in range(1, 31)],
    }
    links = [
        (base + a, base + b, 1) for base, edges in subgraphs.items() for a, b in edges
    ]
    id_ranges = [
        range(base, base + len(edges) + 1) for base, edges in subgraphs.items()
    ]
    candidates = [
        pair for ids in id_ranges for pair in itertools.product(ids, repeat=2)
    ]
    folder = write_tables(tmp_path, labeled_pairs=links, candidate_pairs=candidates)
    actual = compare_rooted_pagerank_to_exact(spark, DenseGraph.read(folder))
    assert actual.groupby(actual.src // 100).close.mean().min() >= 0.9


def test_core_numbers_match_k_core_peeling(spark, graph):
    expected = np.zeros(len(graph.ids), int)
    in_core = np.ones(len(graph.ids), bool)
    adjacency, k = graph.adjacent, 0
    while in_core.any():
        expected[in_core], k = k, k + 1
        while (low_degree := in_core & (adjacency @ in_core < k)).any():
            in_core &= ~low_degree
    actual = graph.by_vertex(network.core_numbers(spark, graph.folder))
    assert list(actual.core_number) == list(expected) and list(actual.degree) == list(
        adjacency.sum(1)
    )


def test_core_numbers_converge_on_long_chain_without_one_iteration_per_edge(
    spark, tmp_path
):
    ids = random.Random(0).sample(range(10**6), 3_000)
    links = [(a, b, 1) for a, b in [*itertools.pairwise(ids), (ids[0], ids[499])]]
    actual = network.core_numbers(spark, write_tables(tmp_path, labeled_pairs=links))
    assert {row.id: row.core_number for row in actual.collect()} == {
        paper: 2 if index < 500 else 1 for index, paper in enumerate(ids)
    }


def test_triangle_total_is_exact_for_small_graph(spark, awkward_dir):
    arcs = run_reference_sql(awkward_dir, "collect_neighbours").query("id != neighbour")
    degrees = arcs.groupby("id").size()
    wedges = (degrees * (degrees - 1) // 2).sum()
    closed_wedges = run_reference_sql(
        awkward_dir, "triangle_counts"
    ).triangles_count.sum()
    actual = network.approx_triangle_total(spark, awkward_dir).collect()
    assert actual == [
        (len(arcs) / 2, wedges, closed_wedges / 3, closed_wedges / wedges)
    ]


def test_triangle_sample_grows_until_estimate_is_accurate(spark, medium_dir):
    exact = run_reference_sql(medium_dir, "triangle_counts").triangles_count.sum() / 3
    estimate = (
        network.approx_triangle_total(spark, medium_dir, sample_size=500)
        .first()
        .triangles
    )
    assert estimate == pytest.approx(exact, rel=0.1)


def test_sampled_triangle_estimate_accounts_for_clique(spark, tmp_path):
    strip = [(paper, paper + step, 0) for paper in range(60_000) for step in (1, 2)]
    clique = [(-a, -b, 0) for a, b in itertools.combinations(range(1, 61), 2)]
    folder = write_tables(tmp_path, labeled_pairs=strip + clique)
    exact = 59_999 + 34_220
    estimate = (
        network.approx_triangle_total(spark, folder, sample_size=1_000)
        .first()
        .triangles
    )
    assert estimate != exact and estimate == pytest.approx(exact, rel=0.1)


def test_embeddings_rank_held_out_links_above_non_links(spark, medium_dir, tmp_path):
    network.vertex_embeddings(spark, medium_dir, output=str(tmp_path))
    vectors = pd.read_parquet(tmp_path / "embeddings").set_index("id").embedding
    pairs = run_reference_sql(medium_dir, "split_pairs").query(
        "not training and label in (0, 1)"
    )
    pairs = pairs[pairs.src.isin(vectors.index) & pairs.dst.isin(vectors.index)]
    cosines = (np.stack(vectors[pairs.src]) * np.stack(vectors[pairs.dst])).sum(axis=1)
    assert compute_roc_auc(cosines, pairs.label) > 0.8


@pytest.mark.usefixtures("tight_limits")
def test_every_training_vertex_has_unit_norm_embedding(spark, awkward_dir):
    actual = network.vertex_embeddings(spark, awkward_dir).toPandas()
    assert sorted(actual.id) == sorted(
        set(run_reference_sql(awkward_dir, "training_arcs").id)
    )
    vectors = np.stack(actual.embedding)
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, rtol=1e-5)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (network.pagerank, []),
        (network.link_components, []),
        (network.core_numbers, []),
        (network.link_communities, []),
        (network.approx_two_hop_reach, []),
        (network.approx_triangle_total, [(0, 0, 0, 0.0)]),
        (unsupervised.approx_rooted_pagerank, [(1, 1, 0.0)]),
    ],
)
def test_graph_without_edges(spark, tmp_path, query, expected):
    folder = write_tables(tmp_path, labeled_pairs=[(1, 1, 1)], candidate_pairs=[(1, 1)])
    assert query(spark, folder).collect() == expected
