import math

import numpy as np
import pytest

from citeweave.llm import queries
from citeweave.llm.embedding_dedup import EmbeddingDeduplicator
from citeweave.llm.lattice import E8_ROOTS, LatticeHash, nearest_e8_points
from citeweave.sources.tables import create_local_df
from tests.llm.support import components, read_sample_rows, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def groups(spark, rows, **options):
    embeddings_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    return sorted(EmbeddingDeduplicator(**options).groups(embeddings_df).collect())


def expected_rows(adjacency):
    component_ids = components(range(len(adjacency)), np.argwhere(adjacency).tolist())
    return [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i])
        for i in range(len(adjacency))
    ]


def build_adjacency_matrix(vectors, labels):
    is_match = (
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
    ) & np.equal.outer(labels, labels)
    return is_match & ~np.eye(len(vectors), dtype=bool)


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5_000, 8))
    nearest = nearest_e8_points(points)
    assert len(E8_ROOTS) == 240 and ((E8_ROOTS**2).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    # A point is in an E8 Voronoi cell iff no root vector, added to the centre, moves it closer.
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


def test_multi_probe_improves_recall():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((2_000, 64)))
    cells_a, cells_b = (
        LatticeHash().cells(v, 0)
        for v in (vectors, generate_vectors_at_cosine(rng, vectors, 0.93))
    )
    assert (cells_a[:, :1] == cells_b).any(axis=1).mean() > 1.5 * (
        cells_a[:, 0] == cells_b[:, 0]
    ).mean()


def test_high_recall_at_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(2)
    anchors = l2_normalize(rng.standard_normal((1_000, 64)))
    above = generate_vectors_at_cosine(rng, anchors[:600], 0.9301)
    below = generate_vectors_at_cosine(rng, anchors[600:], 0.9299)
    vectors = np.vstack([anchors, above, below])
    actual = groups(spark, [(i, v, 0) for i, v in enumerate(vectors.tolist())])
    degrees = np.array([row.n_links for row in actual])
    assert (
        degrees.max() == 1
        and degrees[:600].mean() >= 0.97
        and not degrees[600:1_000].any()
    )


@pytest.mark.usefixtures("cluster_paths")
def test_colliding_pairs_are_counted_once_in_cluster_with_duplicates(spark):
    rng = np.random.default_rng(3)
    lattice = LatticeHash(tables=3)
    cluster = generate_vectors_at_cosine(
        rng, np.repeat(l2_normalize(rng.standard_normal((1, 64))), 90, axis=0), 0.966
    )
    vectors = np.vstack(
        [cluster, rng.standard_normal((40, 64)), cluster[[0] * 40], 3 * cluster[:5]]
    )
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    cells = np.stack(
        [lattice.cells(l2_normalize(vectors), table) for table in range(3)], axis=1
    )
    collisions = (cells[:, None, :, :1] == cells[None]).any(axis=(2, 3))
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = groups(spark, rows, lattice=lattice, part_rows=16)
    assert actual == expected_rows(
        build_adjacency_matrix(vectors, labels) & (collisions | collisions.T)
    )


@pytest.mark.usefixtures("cluster_paths")
def test_dense_cluster_link_counts_include_boundary_vectors(spark):
    rng = np.random.default_rng(4)
    centre = np.repeat(l2_normalize(rng.standard_normal((1, 64))), 400, axis=0)
    cluster = generate_vectors_at_cosine(rng, centre, 0.997)
    boundary = generate_vectors_at_cosine(rng, centre[:20], 0.94)
    vectors = np.vstack(
        [boundary, cluster, cluster[:30], rng.standard_normal((30, 64))]
    )
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    actual = groups(
        spark, rows, lattice=LatticeHash(tables=40), part_rows=100, crowd_rows=40
    )
    assert actual == expected_rows(build_adjacency_matrix(vectors, labels))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    noise_expr = "xxhash64(id, i) / 9.2e18"
    vector_expr = f"transform(sequence(1, 64), i -> if(id % 3 = 0, 1 + 0.1 * {noise_expr}, {noise_expr}))"
    embeddings_df = spark.range(45_000).selectExpr(
        "id AS vec_id", f"{vector_expr} AS embedding", "0 AS label"
    )
    counts_df = (
        EmbeddingDeduplicator().groups(embeddings_df).groupBy("n_links", "kept").count()
    )
    assert set(counts_df.collect()) == {
        (0, True, 30_000),
        (14_999, False, 14_999),
        (14_999, True, 1),
    }


def test_sample_vectors_match_brute_force(spark, medium_dir):
    rows = read_sample_rows(medium_dir, "embeddings", "vec_id", "embedding", "label")
    _, vectors, labels = zip(*sorted(rows))
    actual = sorted(queries.embedding_duplicates(spark, medium_dir).collect())
    assert actual == expected_rows(build_adjacency_matrix(np.array(vectors), labels))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 1)]
    rows += [(23, [1.0, 2.0, 0.0], 0), (None, [1.0, 2.0], 0)]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e300, 2e300], 0),
        (31, [5.0], 4),
    ]
    rows += [
        (32, [1e-300, 2e-300], 0),
        (40, [0.5] * 5_000, 0),
        (41, [0.5] * 4_999 + [0.4], 0),
    ]
    singletons = [(i, 0, i, True) for i in [*range(12), 20, 21, 22, 23]]
    duplicates = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert groups(spark, rows) == [
        *singletons,
        *duplicates,
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_handles_empty_input(spark):
    assert groups(spark, []) == []
