"""Near-duplicate embedding detection using E8 lattice hashing and cosine similarity."""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.expressions import uniform
from citeweave.llm import buckets
from citeweave.llm.batches import Batches, to_list_array, map_batches
from citeweave.llm.lattice import LatticeHash
from citeweave.llm.tables import lookup
from citeweave.operators.windows import top_n_per_group
from citeweave.runtime.workspace import materialize

VECTORS_PER_PROJECTION = 1024
LINKS_SCHEMA = "id bigint, root bigint, links bigint"

# A hot cell's centre is the mean of a sample of its vectors. Hot cells beyond MAX_CENTRES fall back
# to tiled pairwise comparison.
MAX_CENTRES, VECTORS_PER_CENTRE = 256, 32

Centre = tuple[int, np.ndarray]

# Spark orders NaN above infinity, so this check also rejects NaN.
IS_FINITE_NONZERO = """
    forall(embedding, x -> abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)
"""


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors with the same ``label`` whose cosine similarity is at least ``threshold``.

    Two vectors are a candidate pair if the home cell of one is among the cells of the other in any
    hash table of ``lattice``. Cell keys are shuffled without their vectors, which are joined back
    only for cells with multiple members. Exact duplicates are collapsed before the search.
    ``part_rows`` controls how the work is partitioned and does not affect results.

    Hot cells, with more than ``crowd_rows`` vectors, avoid a full pairwise comparison. By the
    triangle inequality, all vectors within half the threshold angle of the cell's centre are linked
    to each other. Links within this clique are counted directly, and its members are compared only
    with vectors outside it.
    """

    threshold: float = 0.93
    lattice: LatticeHash = LatticeHash()
    part_rows: int = 2048
    crowd_rows: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("threshold must lie between 0 and 1")

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id, n_links, component_id, kept`` for ``vec_id, embedding, label`` rows.

        ``component_id`` is the smallest id in the connected component, and that vector is ``kept``.
        A vector has no links if its label is null, if it is null, empty or zero, or if it has a
        null or non-finite element. Vectors of different dimensions are never linked. Rows with a
        null id are dropped, and duplicate ids resolve to the lowest row by label and embedding.
        """
        vectors = materialize(
            embeddings.filter("vec_id IS NOT NULL")
            .selectExpr(
                "vec_id", "label", "CAST(embedding AS array<double>) AS embedding"
            )
            .groupBy("vec_id")
            .agg(F.expr("min(struct(label, embedding)) AS row"))
            .select("vec_id", "row.*")
            .selectExpr(
                "vec_id",
                f"if(label IS NOT NULL AND {IS_FINITE_NONZERO}, xxhash64(label), NULL) AS scope",
                "embedding",
            )
        )
        unique_vectors = materialize(
            vectors.filter("scope IS NOT NULL")
            .groupBy("scope", "embedding")
            .agg(F.expr("bigint(min(vec_id)) AS id"), F.count("*").alias("copies"))
        )
        exact_duplicates = materialize(unique_vectors.filter("copies > 1"))
        canonical_ids = lookup(
            vectors, exact_duplicates, ["scope", "embedding"], "left"
        ).selectExpr(
            "vec_id", "coalesce(id, vec_id) AS id", "coalesce(copies, 1) AS copies"
        )
        return lookup(
            canonical_ids, self._linked(unique_vectors), ["id"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, id) AS component_id",
            "vec_id = coalesce(component_id, id) AS kept",
        )

    def _linked(self, unique_vectors: DataFrame) -> DataFrame:
        """Return ``id, links, component_id`` for vectors linked to a non-identical vector."""
        cells = materialize(
            map_batches(
                unique_vectors, self._hash_batches, "id bigint, cells array<bigint>"
            )
        )
        cliques = self._cliques(unique_vectors, cells)
        members = (
            lookup(cells, cliques, ["id"], "left")
            .selectExpr("id", "clique", "posexplode(cells) AS (place, bucket)")
            .selectExpr(
                "bucket",
                "id",
                "clique",
                f"place % {1 + self.lattice.probes} = 0 is_home",
            )
        )
        candidates = buckets.find_candidate_buckets(
            members, self.part_rows, required="is_home", clique="clique"
        )
        verified = buckets.map_tiles(
            candidates.join(unique_vectors, "id"), self._link_tiles, LINKS_SCHEMA
        )
        clique_stats = cliques.groupBy("clique").agg(
            F.expr("min(id) root"), F.expr("sum(copies) size")
        )
        clique_members = cliques.join(F.broadcast(clique_stats), "clique")
        links = materialize(
            verified.union(clique_members.selectExpr("id", "root", "size - copies"))
        )
        link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
        return materialize(link_counts.join(buckets.components(links), "id"))

    def _cliques(self, unique_vectors: DataFrame, cells: DataFrame) -> DataFrame:
        """Materialize ``id, clique, copies`` for vectors near the centre of a hot cell."""
        sampled = cells.filter(uniform("id") < VECTORS_PER_CENTRE / self.crowd_rows)
        home_cells = sampled.selectExpr("id", "cells[0] AS cell")
        cell_sizes = (
            home_cells.groupBy("cell").count().filter(f"count > {VECTORS_PER_CENTRE}")
        )
        hot_cells = [
            row.cell
            for row in cell_sizes.orderBy(F.desc("count"), "cell").take(MAX_CENTRES)
        ]
        cell_window = Window.partitionBy("cell").orderBy("id")
        hot_members = home_cells.filter(F.col("cell").isin(hot_cells))
        centre_samples = top_n_per_group(
            hot_members, cell_window, VECTORS_PER_CENTRE, "place"
        )
        vectors = centre_samples.join(unique_vectors, "id").toArrow().sort_by("id")

        centres: list[Centre] = []
        for cell in hot_cells:
            (rows,) = (
                vectors.filter(pc.field("cell") == cell).combine_chunks().to_batches()
            )
            if (self._nearest_centres(rows, centres) < 0).all():
                mean = _normalize_embeddings(rows).mean(axis=0)
                centres.append((rows["scope"][0].as_py(), mean / np.linalg.norm(mean)))
        assign_cliques = functools.partial(self._assign_batches, centres=centres)
        in_scope = unique_vectors.filter(
            F.col("scope").isin([scope for scope, _ in centres])
        )
        return materialize(
            map_batches(
                in_scope, assign_cliques, "id bigint, clique bigint, copies bigint"
            )
        )

    def _nearest_centres(
        self, rows: pa.RecordBatch, centres: list[Centre]
    ) -> np.ndarray:
        """Return, per row, the index of the first centre within half the threshold angle, or -1."""
        unit_vectors = _normalize_embeddings(rows)
        assignments = np.full(rows.num_rows, -1)
        min_cosine = math.sqrt((1 + self.threshold) / 2) + 1e-12
        for i, (scope, centre) in enumerate(centres):
            if len(centre) == unit_vectors.shape[1]:
                is_near = (unit_vectors @ centre >= min_cosine) & (
                    rows["scope"].to_numpy() == scope
                )
                assignments[is_near & (assignments < 0)] = i
        return assignments

    def _assign_batches(self, batches: Batches, centres: list[Centre]) -> Batches:
        for batch in batches:
            for rows in _group_by_dimension(batch):
                clique = self._nearest_centres(rows, centres)
                columns = {"id": rows["id"], "clique": clique, "copies": rows["copies"]}
                yield pa.record_batch(columns).filter(clique >= 0)

    def _hash_batches(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows in _group_by_dimension(batch):
                cells = self._cells(rows).reshape(rows.num_rows, -1)
                cell_lists = to_list_array(
                    cells.ravel(), np.full(rows.num_rows, cells.shape[1])
                )
                yield pa.record_batch({"id": rows["id"], "cells": cell_lists})

    def _cells(self, rows: pa.RecordBatch) -> np.ndarray:
        """Return bucket keys indexed by row, table and probe. Keys differ between labels."""
        chunks = np.array_split(
            _normalize_embeddings(rows), -(-rows.num_rows // VECTORS_PER_PROJECTION)
        )
        cells_by_table = [
            np.concatenate([self.lattice.cells(chunk, table) for chunk in chunks])
            for table in range(self.lattice.tables)
        ]
        return (
            np.stack(cells_by_table, axis=1) ^ rows["scope"].to_numpy()[:, None, None]
        )

    def _link_tiles(self, tiles: pa.RecordBatch) -> Batches:
        for rows in _group_by_dimension(tiles):
            # Most candidates are false positives, so recompute cells only for rows with a link.
            has_link = np.zeros(rows.num_rows, bool)
            for left, right in self._similar_pairs(rows):
                has_link[left] = has_link[right] = True
            if has_link.any():
                yield self._count_links(rows.filter(has_link))

    def _similar_pairs(self, rows: pa.RecordBatch) -> Iterator[buckets.Pairs]:
        unit_vectors = _normalize_embeddings(rows)
        is_home = rows["is_home"].to_numpy(zero_copy_only=False)
        clique = pc.coalesce(rows["clique"], ~np.arange(rows.num_rows)).to_numpy()

        def is_similar(left: slice, right: slice) -> np.ndarray:
            is_candidate = (is_home[left, None] | is_home[right]) & (
                clique[left, None] != clique[right]
            )
            return is_candidate & (
                unit_vectors[left] @ unit_vectors[right].T >= self.threshold
            )

        return buckets.find_similar_pairs(rows, is_similar)

    def _count_links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Count each link exactly once, in the first cell where its vectors are compared."""
        ids, bucket, copies = (
            rows[name].to_numpy() for name in ("id", "bucket", "copies")
        )
        cells = self._cells(rows)
        link_counts = np.zeros(rows.num_rows, np.int64)

        def count_and_yield_links() -> Iterator[buckets.Pairs]:
            for left, right in self._similar_pairs(rows):
                is_first = _first_shared_cell(cells, left, right) == bucket[left]
                left, right = left[is_first], right[is_first]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                yield left, right

        roots = ids[
            buckets.find_component_roots(rows.num_rows, count_and_yield_links())
        ]
        return pa.record_batch({"id": ids, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )


def _first_shared_cell(
    cells: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return, per pair, the first home cell of either vector that is among the other's cells."""
    shared_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table in range(cells.shape[1]):
        for home_side, probe_side in ((left, right), (right, left)):
            home_cells = cells[home_side[pending], table, 0]
            is_shared = (cells[probe_side[pending], table] == home_cells[:, None]).any(
                axis=1
            )
            shared_cells[pending[is_shared]] = home_cells[is_shared]
            pending = pending[~is_shared]
    return shared_cells


def _group_by_dimension(rows: pa.RecordBatch) -> Batches:
    dimensions = pc.list_value_length(rows["embedding"])
    return (rows.filter(pc.equal(dimensions, dim)) for dim in dimensions.unique())


def _normalize_embeddings(rows: pa.RecordBatch) -> np.ndarray:
    """L2-normalize the embeddings, scaling by the largest magnitude first to avoid overflow."""
    vectors = rows["embedding"].flatten().to_numpy().reshape(rows.num_rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
