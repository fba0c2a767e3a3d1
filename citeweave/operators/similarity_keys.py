"""Blocking keys for set similarity joins, shared by similar sets but rarely by unrelated ones.

Each public function takes the sets and the ``id, size`` of those to search. It returns a
materialized table of ``id, size, key, as_smaller, as_larger``, where the flags indicate whether the
key applies when the set is the smaller or the larger side of a pair.
"""

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.minhash import LshBanding
from citeweave.operators.sets import PackedSets
from citeweave.runtime import settings
from citeweave.runtime.skew import HotKeys, estimate_hot_key_counts
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import create_local_df

# Sets up to this size are keyed by combinations of members, larger ones by single members.
MAX_SHORT_SET_SIZE = 20


def prefix_keys(
    sets: PackedSets,
    searched: DataFrame,
    threshold: Fraction,
    min_size: int,
    key_width: int,
) -> DataFrame:
    """Build prefix-filter join keys such that every similar pair shares at least one key.

    With members sorted by ascending frequency, similar sets must have overlapping prefixes
    (Bayardo, Ma and Srikant, 2007). Short sets use composite keys of up to ``key_width`` members,
    which stay selective when the vocabulary is fixed and even rare members occur in many sets.
    """
    members_df = _with_member_frequencies(sets, searched)
    short_sets_df = members_df.filter(f"size <= {MAX_SHORT_SET_SIZE}")
    long_candidates_df = members_df.filter(
        f"size >= {math.ceil(threshold * (MAX_SHORT_SET_SIZE + 1))}"
    )
    long_keys_df = _build_prefix_filter_keys(
        long_candidates_df, threshold, sets.huge
    ).withColumn("as_larger", F.expr(f"size > {MAX_SHORT_SET_SIZE}"))
    return materialize(
        _build_combination_keys(short_sets_df, threshold, min_size, key_width).union(
            long_keys_df
        )
    )


def minhash_keys(
    sets: PackedSets,
    searched: DataFrame,
    threshold: Fraction,
    band_width: int,
    recall: float,
) -> DataFrame:
    """Build MinHash LSH join keys; a pair at the threshold collides with probability ``recall``.

    Boilerplate common to many sets creates hot buckets of unrelated sets. These are split by
    prefix-filter key. Any two similar sets share such a key, so no recall is lost.
    """
    banding = LshBanding.choose(band_width, float(threshold), recall)
    buckets_df = materialize(
        _build_lsh_bucket_keys(sets.chunks_with(searched), banding)
    )
    output_exprs = ["id", "size", "key", "true AS as_smaller", "true AS as_larger"]
    hot_buckets_df = materialize(
        estimate_hot_key_counts(
            buckets_df.select("key"), settings.get_chunk_size(searched.sparkSession)
        )
    ).toDF("key", "row_count")
    if hot_buckets_df.isEmpty():
        return buckets_df.selectExpr(*output_exprs)

    hot_keys = HotKeys.from_counts(hot_buckets_df)
    skewed_df = materialize(
        hot_keys.lookup(buckets_df, hot_buckets_df, "key").selectExpr(
            "id", "size", "key bucket"
        )
    )
    members_df = _with_member_frequencies(
        sets, skewed_df.select("id", "size").distinct()
    )
    split_keys_df = sets.huge.lookup(
        _build_prefix_filter_keys(members_df, threshold, sets.huge),
        skewed_df.drop("size"),
        "id",
    ).selectExpr(
        "id", "size", "xxhash64(bucket, key) AS key", "as_smaller", "true AS as_larger"
    )
    unskewed_df = hot_keys.lookup(
        buckets_df, hot_buckets_df, "key", "left_anti"
    ).selectExpr(*output_exprs)
    return materialize(unskewed_df.union(split_keys_df))


def _build_lsh_bucket_keys(chunks_df: DataFrame, banding: LshBanding) -> DataFrame:
    """Return one ``key`` per set and band, merging shard signatures by element-wise minimum."""
    signature = F.posexplode(banding.signature("members")).alias("band", "minima")
    unsharded_df = chunks_df.filter("NOT sharded").select("id", "size", signature)
    min_exprs = ", ".join(f"min(minima[{i}])" for i in range(banding.width))
    merged_shards_df = (
        chunks_df.filter("sharded")
        .select("id", "size", signature)
        .groupBy("id", "size", "band")
        .agg(F.expr(f"array({min_exprs})"))
    )
    return unsharded_df.union(merged_shards_df).selectExpr(
        "id", "size", "xxhash64(band, minima) AS key"
    )


def _with_member_frequencies(sets: PackedSets, searched: DataFrame) -> DataFrame:
    """Return ``id, size, member`` with ``holders``, the member's frequency in the searched sets."""
    members_df = sets.chunks_with(searched).selectExpr(
        "id", "size", "explode(members) AS member"
    )
    frequencies_df = materialize(
        members_df.groupBy("member").agg(F.count("*").alias("holders"))
    )
    return HotKeys.from_counts(frequencies_df, of=sets.chunks).lookup(
        members_df, frequencies_df, "member"
    )


def _build_combination_keys(
    members_df: DataFrame, threshold: Fraction, min_size: int, key_width: int
) -> DataFrame:
    # The patterns depend only on constants, so they stay at a few thousand rows for any input.
    patterns_df = create_local_df(
        members_df.sparkSession,
        _generate_key_patterns(threshold, min_size, key_width),
        "size bigint, places array<int>, as_smaller boolean",
    )
    member_exprs = ", ".join(f"rarest[get(places, {i})]" for i in range(key_width))
    return (
        members_df.groupBy("id", "size")
        .agg(F.expr("sort_array(collect_list((holders, member))).member AS rarest"))
        .join(F.broadcast(patterns_df), "size")
        .selectExpr(
            "id",
            "size",
            f"xxhash64({member_exprs}) AS key",
            "as_smaller",
            "true AS as_larger",
        )
    )


def _generate_key_patterns(
    threshold: Fraction, min_size: int, key_width: int
) -> Iterator[tuple[int, tuple[int, ...], bool]]:
    """Yield the member positions that make up each composite key, for every short set size.

    If two sets must share n members, the first w of those lie before the last n - w of either set.
    """

    def min_overlap(smaller_size: int, larger_size: int) -> int:
        return math.ceil(threshold / (1 + threshold) * (smaller_size + larger_size))

    def build_patterns(smaller_size: int, size: int) -> set[tuple[int, ...]]:
        width = min(key_width, min_overlap(smaller_size, smaller_size))
        return set(
            itertools.combinations(
                range(size - min_overlap(smaller_size, size) + width), width
            )
        )

    for size in range(min_size, MAX_SHORT_SET_SIZE + 1):
        candidate_sizes = range(max(min_size, math.ceil(threshold * size)), size + 1)
        same_size_patterns = build_patterns(size, size)
        for positions in sorted(
            same_size_patterns.union(
                *(build_patterns(s, size) for s in candidate_sizes)
            )
        ):
            yield size, positions, positions in same_size_patterns


def _build_prefix_filter_keys(
    members_df: DataFrame, threshold: Fraction, hot_ids: HotKeys
) -> DataFrame:
    """Key sets of any size by their least frequent members: ``id, size, key, as_smaller``.

    The prefix cutoff comes from each set's histogram of member frequencies, which avoids sorting a
    whole set in a single task.
    """

    def cutoff_expr(overlap_ratio: Fraction) -> str:
        in_prefix = f"as_common * {overlap_ratio.denominator} >= size * {overlap_ratio.numerator}"
        return f"max(if({in_prefix}, holders, NULL))"

    cutoffs_df = (
        members_df.groupBy("id", "size", "holders")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY id ORDER BY holders DESC) AS as_common"
        )
        .groupBy("id")
        .agg(
            F.expr(f"{cutoff_expr(threshold)} AS as_larger_up_to"),
            F.expr(
                f"{cutoff_expr(2 * threshold / (1 + threshold))} AS as_smaller_up_to"
            ),
        )
    )
    return (
        hot_ids.lookup(members_df, cutoffs_df, "id")
        .filter("holders <= as_larger_up_to")
        .selectExpr(
            "id", "size", "member AS key", "holders <= as_smaller_up_to AS as_smaller"
        )
    )
