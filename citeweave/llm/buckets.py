"""Skew-tolerant self-join of rows that share a hash bucket.

Candidate pairs are never materialized as Spark rows. A hot bucket is split into parts, each pair of
parts forms a tile of bounded size, and tasks compare the rows in their tiles with matrix
operations. Tasks emit only a spanning forest of the links, which has the same connected components.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.graph.components import connected_components
from citeweave.graph.structure import Graph
from citeweave.llm.batches import Batches, map_batches
from citeweave.runtime.sizes import estimate_task_count
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize

ROWS_PER_MATRIX = 128

Pairs = tuple[np.ndarray, np.ndarray]


def find_candidate_buckets(
    members: DataFrame,
    part_rows: int,
    required: str = "true",
    clique: str = "int(NULL)",
) -> DataFrame:
    """Return the ``bucket, id`` rows of multi-row buckets, adding ``part`` and ``partners``.

    A bucket is kept only if at least one of its rows satisfies the ``required`` condition. Rows
    with the same ``clique`` are already known to be linked. If a bucket contains exactly one
    clique, the clique's parts are numbered last and paired only with those of the other rows.
    """
    bucket_sizes = materialize(
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"if(min({clique}) = max({clique}), count({clique}), 0) AS settled"),
            F.expr(f"any({required}) AS counts"),
        )
        .filter("size > greatest(settled, 1) AND counts")
        .drop("counts")
    )
    in_clique = f"settled > 0 AND {clique} IS NOT NULL"
    other_parts = f"ceil((size - settled) / {part_rows})"
    clique_parts = f"ceil(settled / {part_rows})"
    part = f"if({in_clique}, {other_parts} + pmod(xxhash64(id), {clique_parts}), pmod(xxhash64(id), {other_parts}))"
    return (
        HotKeys.from_counts(bucket_sizes.drop("settled"))
        .lookup(members, bucket_sizes, "bucket")
        .selectExpr(
            *members.columns,
            f"{part} AS part",
            f"{other_parts} + if({in_clique}, 0, {clique_parts}) partners",
        )
    )


def map_tiles(
    members: DataFrame, function: Callable[[pa.RecordBatch], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to the output of ``find_candidate_buckets`` in batches of whole tiles."""
    tiled = (
        members.withColumn("partner", F.expr("explode(sequence(0, partners - 1))"))
        .withColumn(
            "tile",
            F.expr("shiftleft(least(part, partner), 32) + greatest(part, partner)"),
        )
        .drop("partners")
        .repartition(estimate_task_count(members), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "id")
    )

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            yield from function(batch)

    return map_batches(tiled, process_partition, schema)


def find_similar_pairs(
    tiles: pa.RecordBatch, is_similar: Callable[[slice, slice], np.ndarray]
) -> Iterator[Pairs]:
    """Yield chunks of row indices for each tile's candidate pairs that satisfy ``is_similar``."""
    starts = _tile_starts(tiles)
    sizes = np.diff(starts, append=tiles.num_rows)
    tile_end = np.repeat(starts + sizes, sizes)
    part = tiles["part"].to_numpy()
    partner = tiles["partner"].to_numpy()
    for offset in range(0, tiles.num_rows, ROWS_PER_MATRIX):
        rows = slice(offset, min(offset + ROWS_PER_MATRIX, tiles.num_rows))
        left, right = np.nonzero(
            is_similar(rows, slice(offset, tile_end[rows.stop - 1]))
        )
        left, right = left + offset, right + offset
        is_candidate = (
            (left < right) & (right < tile_end[left]) & (part[left] == partner[right])
        )
        if is_candidate.any():
            yield left[is_candidate], right[is_candidate]


def find_component_roots(count: int, links: Iterable[Pairs]) -> np.ndarray:
    """Return the smallest row index in the connected component of each of ``count`` rows."""
    roots = np.arange(count)
    for left, right in links:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def components(links: DataFrame) -> DataFrame:
    """Return ``id, component_id`` for the endpoints of ``id, root`` links.

    Each connected component is identified by its smallest id.
    """
    graph = Graph.of_pairs(links.selectExpr("id AS src", "root AS dst"))
    return connected_components(graph).selectExpr("id", "component AS component_id")


def _tile_starts(tiles: pa.RecordBatch) -> np.ndarray:
    bucket = tiles["bucket"].to_numpy()
    tile = tiles["tile"].to_numpy()
    is_boundary = (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])
    return np.append(0, np.flatnonzero(is_boundary) + 1)


def _rebatch_by_tile(batches: Batches) -> Batches:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = int(_tile_starts(rows)[-1])
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending
