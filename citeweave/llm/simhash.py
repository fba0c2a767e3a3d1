"""Near-duplicate detection: SimHash (Charikar, 2002), pigeonhole blocking (Manku et al., 2007)."""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from citeweave.llm import buckets
from citeweave.llm.batches import Batches, apply_text_udf
from citeweave.llm.tables import lookup, exclude_doc_ids
from citeweave.operators.windows import top_n_per_group
from citeweave.runtime.sizes import estimate_task_count
from citeweave.runtime.workspace import materialize

SEED = 42
LINKS_SCHEMA = "id bigint, root bigint"

# Lookup table: row v contains the eight bits of byte value v.
BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
BYTE_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


@dataclass(frozen=True)
class SimHash:
    """Clusters documents whose fingerprints are within Hamming distance ``max_distance``.

    Each fingerprint is split into ``blocks`` blocks. Near duplicates differ in at most
    ``max_distance`` blocks, so they match on some combination of the rest, and using every such
    combination as a join key finds all pairs. Six blocks give 20 keys of about 32 bits, which keeps
    random collisions rare across billions of texts. Identical fingerprints are deduplicated first.

    Each bucket is split into chunks of ``part_rows`` rows and verified pairwise in tiles. Near
    duplicates of one text can produce a hot bucket with more than ``max_parts`` chunks. Hot buckets
    are verified by enumerating bit flips at a fixed cost per fingerprint, so the work stays linear
    in the bucket size. ``blocks``, ``part_rows`` and ``max_parts`` only control how the work is
    partitioned and do not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    blocks: int = 6
    part_rows: int = 4096
    max_parts: int = 64

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < self.blocks <= 64:
            raise ValueError(
                "expected shingle_words >= 1 and 0 <= max_distance < blocks <= 64"
            )

    def fingerprint(self) -> Column:
        """Return the SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a
        shingle is treated as a single shingle. Null or blank text has fingerprint 0.
        """
        return apply_text_udf(self._fingerprints, "bigint")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one ``doc_id, fingerprint, component_id, kept, n_rows`` row per document id.

        ``component_id`` is the smallest id in the connected component, and that document is marked
        ``kept``. Rows with a null id are dropped. The ``n_rows`` rows that share an id count as one
        document with their minimum fingerprint. Blank texts are duplicates of each other.
        """
        fingerprints = materialize(
            documents.filter("doc_id IS NOT NULL")
            .select("doc_id", self.fingerprint().alias("fingerprint"))
            .groupBy("doc_id")
            .agg(
                F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows")
            )
        )
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(
                F.expr("min(doc_id) id"), F.expr("count(*) copies")
            )
        )
        duplicate_groups = materialize(
            distinct_fingerprints.join(
                buckets.components(self.links(distinct_fingerprints)), "id", "left"
            )
            .filter("copies > 1 OR component_id IS NOT NULL")
            .selectExpr("fingerprint", "coalesce(component_id, id) AS component_id")
        )
        return (
            lookup(fingerprints, duplicate_groups, ["fingerprint"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.expr("doc_id = component_id"))
            .select("doc_id", "fingerprint", "component_id", "kept", "n_rows")
        )

    def links(self, distinct_fingerprints: DataFrame) -> DataFrame:
        """Return enough ``id, root`` edges to connect each cluster of ``id, fingerprint`` rows.

        Both input columns must be unique and non-null. A root may be several hops from its id.
        """
        block_key = F.explode(F.array(*self._block_keys()))
        bucket_members = distinct_fingerprints.select(
            "id", "fingerprint", block_key.alias("bucket")
        )
        candidates = buckets.find_candidate_buckets(bucket_members, self.part_rows)
        is_hot_bucket = F.col("partners") > self.max_parts
        tile_edges = buckets.map_tiles(
            candidates.filter(~is_hot_bucket), self._link_tiles, LINKS_SCHEMA
        )
        hot_bucket_rows = materialize(
            candidates.filter(is_hot_bucket).select("id", "fingerprint").distinct()
        )
        return (
            tile_edges
            if hot_bucket_rows.isEmpty()
            else tile_edges.union(self._link_crowds(hot_bucket_rows))
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one full row for the smallest id in each cluster, plus all rows with a null id."""
        groups = self.groups(documents)
        unique_documents = exclude_doc_ids(
            documents, groups.filter("NOT kept OR n_rows > 1")
        )
        duplicate_ids = groups.filter("kept AND n_rows > 1").select("doc_id")
        if duplicate_ids.isEmpty():
            return unique_documents
        duplicate_rows = lookup(
            documents, materialize(duplicate_ids), ["doc_id"], "left_semi"
        ).select(
            "doc_id",
            self.fingerprint().alias("fingerprint"),
            F.struct("*").alias("row"),
        )
        dedup_window = Window.partitionBy("doc_id").orderBy("fingerprint", "row.text")
        return unique_documents.unionByName(
            top_n_per_group(duplicate_rows, dedup_window, 1, "place").select("row.*")
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        bits = np.zeros((len(texts), 64), bool)
        for row, text in enumerate(texts.cast(pa.binary())):
            words = text.as_py().lower().split()
            shifted_words = (
                words[i:] for i in range(min(self.shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted_words))
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
            )
            # A histogram of byte values takes an eighth of the work of counting individual bits.
            byte_bins = hashes.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS
            byte_counts = np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(
                8, 256
            )
            bits[row] = 2 * (byte_counts @ BYTE_BITS).ravel() > len(hashes)
        return pa.array(
            np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    def _block_keys(self) -> list[Column]:
        """Build one join key per combination of blocks on which near duplicates can match."""
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [
            (1 << high) - (1 << low) for low, high in itertools.pairwise(boundaries)
        ]
        mask_combinations = itertools.combinations(
            block_masks, self.blocks - self.max_distance
        )
        key_masks = _to_signed_int64(map(sum, mask_combinations))
        return [
            F.expr(f"xxhash64({mask}L, fingerprint & {mask}L)") for mask in key_masks
        ]

    def _link_crowds(self, hot_bucket_rows: DataFrame) -> DataFrame:
        """Link the fingerprints in hot buckets with a meet-in-the-middle join on bit flips.

        ``max_distance`` is split into two radii. A fingerprint within the smaller radius of a
        midpoint is within ``max_distance`` of every fingerprint that reaches that midpoint, so it
        can be their root. No midpoint is a hot key, because the number of distinct fingerprints
        around it is bounded.
        """
        root_radius = self.max_distance // 2
        partitioned_rows = hot_bucket_rows.repartition(
            estimate_task_count(hot_bucket_rows), "id"
        )
        roots = (
            partitioned_rows.select("id", _explode_bit_flips(root_radius))
            .groupBy("midpoint")
            .agg(F.expr("min(id) root"))
        )
        probes = partitioned_rows.select(
            "id", _explode_bit_flips(self.max_distance - root_radius)
        )
        # Force a sort-merge join: the planner underestimates the exploded rows and might broadcast.
        pairs = probes.join(roots.hint("merge"), "midpoint")
        return pairs.filter("id <> root").select("id", "root")

    def _link_tiles(self, tiles: pa.RecordBatch) -> Batches:
        ids = tiles["id"].to_numpy().astype(np.int64)
        fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)

        def is_within_distance(left: slice, right: slice) -> np.ndarray:
            return (
                np.bitwise_count(fingerprints[left, None] ^ fingerprints[right])
                <= self.max_distance
            )

        roots = ids[
            buckets.find_component_roots(
                len(ids), buckets.find_similar_pairs(tiles, is_within_distance)
            )
        ]
        yield pa.record_batch({"id": ids[roots != ids], "root": roots[roots != ids]})


def _explode_bit_flips(max_flips: int) -> Column:
    """Explode ``fingerprint`` into one row per value within Hamming distance ``max_flips``."""
    bit_combinations = (
        bits
        for n in range(max_flips + 1)
        for bits in itertools.combinations(range(64), n)
    )
    masks = _to_signed_int64(sum(1 << bit for bit in bits) for bits in bit_combinations)
    mask_array = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<bigint>")
    flipped = F.transform(
        mask_array, lambda mask: mask.bitwiseXOR(F.col("fingerprint"))
    )
    return F.explode(flipped).alias("midpoint")


def _to_signed_int64(masks: Iterable[int]) -> np.ndarray:
    return np.fromiter(masks, np.uint64).view(np.int64)
