"""Compute set intersections between the two endpoints of many pairs.

Common neighbours, triangles, shared terms and sparse dot products all reduce to this operation.
Regular sets are shuffled as a single array and intersected within a row. A large set, such as the
neighbours of the most cited paper, is never collected into one row: it is hash-sharded and probed
with each member of the other endpoint's set. The cost of a pair is therefore roughly proportional
to the size of its smaller set.

Extra pair columns are passed through. Their names must not collide with the set columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import ENDPOINT_COLUMNS, join_on_both_endpoints
from citeweave.runtime import settings
from citeweave.runtime.sizes import estimate_size_bytes, repartition_if_small
from citeweave.runtime.skew import HotKeys, estimate_hot_key_counts, salted_join
from citeweave.runtime.workspace import materialize

SHARD_KEY_COLUMNS = ("shard", "id")
MEMBER_SHARD_EXPR = "pmod(xxhash64(member), shards)"
PROBE_KEY_EXPR = "xxhash64(slot, id)"
MEMBER_GROUPS_EXPR = (
    "if(shards IS NULL, array(members), transform(members, m -> array(m)))"
)
COMMON_MEMBERS_EXPR = "if(small_single = big_single, array(big_single), array_intersect(small_members, big_members))"

# Broadcast the lookup table of large sets if its size on disk is within this limit.
MAX_BROADCAST_BYTES = 4 * 2**20


@dataclass(frozen=True)
class PackedSets:
    """One set of ``bigint`` members per id, optionally weighted, in arrays of bounded length.

    Attributes:
        chunks: ``id, slot, sharded, members`` and, if weighted, the parallel array ``weights``.
            ``slot`` is the shard number for a sharded set and the id for an unsharded one.
        large: ``id, size, shards`` for the sets that need more than one chunk.
        huge: The ids of the sets that are too large for one task.
    """

    chunks: DataFrame
    large: DataFrame
    huge: HotKeys

    @classmethod
    def pack(cls, entries: DataFrame, sizes: DataFrame | None = None) -> PackedSets:
        """Pack and materialize distinct ``id, member`` rows, with an optional ``weight`` column.

        ``sizes`` optionally provides each id's precomputed member count, or an upper bound on it.
        """
        return cls._gather(entries, sizes, lambda df: df)

    @classmethod
    def tally(cls, entries: DataFrame) -> PackedSets:
        """Pack and materialize ``id, member, weight`` rows, summing duplicate members' weights.

        No rows are dropped. Only the set sizes, which determine sharding, are estimated, because
        exact counts would shuffle nearly every row a second time.
        """
        estimated_counts = estimate_hot_key_counts(
            entries.select("id"), settings.get_chunk_size(entries.sparkSession)
        )
        sizes = estimated_counts.select("id", F.ceil("row_count"))
        weight = F.sum("weight").alias("weight")
        return cls._gather(
            entries,
            sizes,
            lambda rows: rows.groupBy(*SHARD_KEY_COLUMNS, "member").agg(weight),
        )

    @classmethod
    def _gather(
        cls,
        entries: DataFrame,
        sizes: DataFrame | None,
        merge: Callable[[DataFrame], DataFrame],
    ) -> PackedSets:
        large_sets = _prepare_large_set_lookup(
            entries.groupBy("id").count() if sizes is None else sizes
        )
        huge_keys = HotKeys.from_counts(large_sets.drop("shards"), of=entries)
        partitioned = merge(
            _repartition_by_chunk(huge_keys.lookup(entries, large_sets, "id", "left"))
        )
        if "weight" in entries.columns:
            chunks = _aggregate_chunks(
                partitioned, "collect_list((member, weight))"
            ).selectExpr(
                "id",
                "slot",
                "sharded",
                "members.member AS members",
                "members.weight AS weights",
            )
        else:
            chunks = _aggregate_chunks(partitioned, "sort_array(collect_list(member))")
        return cls(materialize(chunks), large_sets, huge_keys)

    @classmethod
    def unite(cls, rows: DataFrame) -> PackedSets:
        """Pack and materialize the union of the ``members`` arrays for each non-null ``id``."""
        rows = materialize(rows.filter("id IS NOT NULL"))
        large_sets = _prepare_large_set_lookup(
            rows.groupBy("id").agg(F.sum(F.size("members")))
        )
        huge_keys = HotKeys.from_counts(large_sets.drop("shards"), of=rows)
        member_groups = (
            huge_keys.lookup(rows, large_sets, "id", "left")
            .withColumn("members", F.expr(f"explode({MEMBER_GROUPS_EXPR})"))
            .withColumn("member", F.get("members", 0))
        )
        union_expr = "sort_array(array_distinct(flatten(collect_list(members))))"
        chunks = _aggregate_chunks(_repartition_by_chunk(member_groups), union_expr)
        return cls(materialize(chunks), large_sets, huge_keys)

    @property
    def entries(self) -> DataFrame:
        """The sets exploded into ``id, member`` rows."""
        return self.chunks.selectExpr("id", "explode(members) AS member")

    @property
    def summaries(self) -> DataFrame:
        """``id, size, content`` of unweighted sets. Sets with the same content hash are equal."""
        return self.chunks.groupBy("id").agg(
            F.expr("sum(size(members)) AS size"),
            F.expr("bit_xor(xxhash64(members)) AS content"),
        )

    def with_unit_weights(self) -> PackedSets:
        """Return the same sets with every member's weight set to 1."""
        unit_weights = F.expr("array_repeat(1L, size(members))")
        return replace(self, chunks=self.chunks.withColumn("weights", unit_weights))

    def chunks_with(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join the chunks to a table with one row per ``id``."""
        return self.huge.lookup(self.chunks, facts, "id", how)

    def divide(
        self, pairs: DataFrame, hot_keys: HotKeys
    ) -> tuple[DataFrame, DataFrame]:
        """Split pairs into those where neither endpoint has a large set, and the rest."""
        large_ids = self.large.select("id")
        if estimate_size_bytes(self.large) <= MAX_BROADCAST_BYTES:
            hot_keys = HotKeys()

        def filter_by_endpoint(rows: DataFrame, endpoint: str, how: str) -> DataFrame:
            return hot_keys.lookup(
                rows, large_ids.toDF(endpoint), endpoint, how
            ).select(*pairs.columns)

        unsharded_src = filter_by_endpoint(pairs, "src", "left_anti")
        sharded_pairs = filter_by_endpoint(pairs, "src", "left_semi").union(
            filter_by_endpoint(unsharded_src, "dst", "left_semi")
        )
        return filter_by_endpoint(unsharded_src, "dst", "left_anti"), sharded_pairs

    def aggregate_shared(
        self, pairs: DataFrame, hot_keys: HotKeys, *aggregates: Column
    ) -> DataFrame:
        """Add aggregates over the intersection of the ``src`` and ``dst`` sets to distinct pair rows.

        The aggregates may use ``member`` and, for weighted sets, ``weight_from`` and ``weight_to``.
        They must ignore rows in which these are null. An unknown id is treated as an empty set.
        ``hot_keys`` holds the skewed ids in ``pairs``.
        """
        return (
            self._shared(pairs, hot_keys, "left")
            .groupBy(*pairs.columns)
            .agg(*aggregates)
        )

    def count_shared(
        self, pairs: DataFrame, hot_keys: HotKeys, output_col: str
    ) -> DataFrame:
        """Add the intersection size of the ``src`` and ``dst`` sets to distinct pair rows."""
        return self.aggregate_shared(
            pairs, hot_keys, F.count("member").alias(output_col)
        )

    def list_shared(self, pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return one row per pair row and ``member`` common to both endpoints, with any weights."""
        return self._shared(pairs, hot_keys, "inner").filter("member IS NOT NULL")

    def list_members(self, rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Explode each input row into one row per ``member`` of the set for its ``id``."""
        with_shard_counts = hot_keys.lookup(rows, self.large.drop("size"), "id", "left")
        return self._with_chunks(with_shard_counts, hot_keys, "inner").selectExpr(
            *rows.columns, "explode(members) AS member"
        )

    @property
    def _weighted(self) -> bool:
        return "weights" in self.chunks.columns

    def _shared(self, pairs: DataFrame, hot_keys: HotKeys, how: str) -> DataFrame:
        """Intersect each pair's sets by probing the larger set with the smaller one."""
        matches = salted_join(
            self._small_ends(repartition_if_small(pairs), hot_keys, how),
            self._as_probes(self.chunks, "id", "sharded", "big", []),
            ["slot", "id"],
            how,
            self._hot_probes(pairs, hot_keys, how).parts(PROBE_KEY_EXPR),
        ).withColumn("member", F.expr(f"explode_outer({COMMON_MEMBERS_EXPR})"))
        if not self._weighted:
            return matches.select(*pairs.columns, "member")
        small_weight, big_weight = (
            f"if(small_single = big_single, {side}_weight,"
            f" {side}_weights[int(array_position({side}_members, member)) - 1])"
            for side in ("small", "big")
        )
        return matches.selectExpr(
            *pairs.columns,
            "member",
            f"if(forward, {small_weight}, {big_weight}) AS weight_from",
            f"if(forward, {big_weight}, {small_weight}) AS weight_to",
        )

    def _small_ends(self, pairs: DataFrame, hot_keys: HotKeys, how: str) -> DataFrame:
        """Return each pair's smaller set, keyed by ``slot`` and ``id`` to join to the other set."""
        passthrough_cols = [*pairs.columns, "forward"]
        small_endpoints = (
            join_on_both_endpoints(pairs, self.large.drop("size"), hot_keys, "left")
            .withColumn(
                "forward", F.expr("coalesce(shards_from, 1) <= coalesce(shards_to, 1)")
            )
            .selectExpr(
                *passthrough_cols,
                "if(forward, src, dst) AS id",
                "if(forward, shards_from, shards_to) AS shards",
                "if(forward, shards_to, shards_from) IS NOT NULL AS other_is_sharded",
            )
        )
        chunks = self._with_chunks(small_endpoints, hot_keys, how)
        return self._as_probes(
            chunks,
            "if(forward, dst, src)",
            "other_is_sharded",
            "small",
            passthrough_cols,
        )

    def _hot_probes(self, pairs: DataFrame, hot_keys: HotKeys, how: str) -> HotKeys:
        """Find skewed probe keys: a hub's unsharded set, or a frequent member of its sharded set.

        A probe key is never more frequent than its id, so detection is skipped if no id is hot.
        """
        if not hot_keys.ids:
            return hot_keys

        def build_probe_keys(sample: DataFrame) -> DataFrame:
            return self._small_ends(sample, hot_keys, how).selectExpr(
                f"{PROBE_KEY_EXPR} AS key"
            )

        threshold = settings.get_hot_key_threshold(pairs.sparkSession)
        return HotKeys.from_counts(
            estimate_hot_key_counts(
                pairs.select(*ENDPOINT_COLUMNS), threshold, build_probe_keys
            )
        )

    def _with_chunks(self, rows: DataFrame, hot_keys: HotKeys, how: str) -> DataFrame:
        """Join rows with ``id`` and ``shards`` (shard count) columns to every chunk of that set."""
        slots = F.expr("explode(coalesce(sequence(0, shards - 1), array(id)))")
        with_slots = rows.withColumn("slot", slots)
        # A huge set is never the smaller side of many pairs, and is too large to replicate per salt.
        salted_keys = hot_keys - self.huge
        return salted_join(
            with_slots, self.chunks, ["slot", "id"], how, salted_keys.parts("id")
        )

    def _as_probes(
        self,
        chunks: DataFrame,
        target_id: str,
        explode_when: str,
        side: str,
        passthrough_cols: list[str],
    ) -> DataFrame:
        """Key chunks by the set ``target_id``, either whole or exploded with the member as slot."""
        payload_cols = [
            f"single AS {side}_single",
            f"if({explode_when}, NULL, members) {side}_members",
        ]
        if self._weighted:
            payload_cols.append(f"weights[place] AS {side}_weight")
            payload_cols.append(f"if({explode_when}, NULL, weights) AS {side}_weights")
        return chunks.selectExpr(
            "*",
            f"posexplode_outer(if({explode_when}, members, NULL)) AS (place, single)",
        ).selectExpr(
            *passthrough_cols,
            f"{target_id} AS id",
            f"coalesce(single, {target_id}) AS slot",
            *payload_cols,
        )


def _prepare_large_set_lookup(sizes: DataFrame) -> DataFrame:
    chunk_size = settings.get_chunk_size(sizes.sparkSession)
    large_sets = sizes.toDF("id", "size").filter(f"size > {chunk_size}")
    lookup = materialize(
        large_sets.withColumn("shards", F.expr(f"ceil(size / {chunk_size})"))
    )
    return (
        F.broadcast(lookup)
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def _repartition_by_chunk(entries: DataFrame) -> DataFrame:
    """Hash each ``member`` to one of its set's ``shards`` and repartition by shard and id."""
    return entries.withColumn("shard", F.expr(MEMBER_SHARD_EXPR)).repartition(
        *SHARD_KEY_COLUMNS
    )


def _aggregate_chunks(partitioned: DataFrame, members_expr: str) -> DataFrame:
    return (
        partitioned.groupBy(*SHARD_KEY_COLUMNS)
        .agg(F.expr(members_expr).alias("members"))
        .selectExpr(
            "coalesce(shard, id) AS slot",
            "id",
            "shard IS NOT NULL AS sharded",
            "members",
        )
    )
