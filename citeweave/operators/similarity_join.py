"""Find pairs of sets whose Jaccard similarity is at or above a threshold.

Candidate pairs come from a join on blocking keys that similar sets share, and each candidate is
then verified exactly. Large groups of identical sets are deduplicated before the search.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import ENDPOINT_COLUMNS
from citeweave.operators.sets import PackedSets
from citeweave.operators.similarity_keys import minhash_keys, prefix_keys
from citeweave.runtime.skew import HotKeys, tiled_join
from citeweave.runtime.workspace import materialize

# Groups with more identical sets than this are searched through a single representative.
MAX_UNGROUPED_DUPLICATES = 32

KeyGenerator = Callable[[PackedSets, DataFrame, Fraction], DataFrame]


def find_similar_sets(
    sets: PackedSets, threshold: float, min_size: int, key_width: int
) -> DataFrame:
    """Return ``src, dst, similarity`` for all pairs at or above the threshold, with ``src < dst``."""
    make_keys = partial(prefix_keys, min_size=min_size, key_width=key_width)
    return _run_similarity_join(sets, threshold, min_size, make_keys)


def find_similar_sets_approx(
    sets: PackedSets,
    threshold: float,
    min_size: int,
    band_width: int = 4,
    recall: float = 0.97,
) -> DataFrame:
    """Approximate ``find_similar_sets`` with MinHash LSH, for large sets of hashes.

    Each qualifying pair is found with probability ``recall``.
    """
    make_keys = partial(minhash_keys, band_width=band_width, recall=recall)
    return _run_similarity_join(sets, threshold, min_size, make_keys)


def _run_similarity_join(
    sets: PackedSets, threshold: float, min_size: int, make_keys: KeyGenerator
) -> DataFrame:
    if not 0 < threshold <= 1 or min_size < 1:
        raise ValueError(
            "expected a threshold above 0 and up to 1, and a size of at least 1"
        )

    def find_pairs(summaries: DataFrame) -> DataFrame:
        exact_threshold = Fraction(threshold).limit_denominator()
        return _verify_candidates(
            sets,
            make_keys(sets, summaries.select("id", "size"), exact_threshold),
            threshold,
        )

    eligible = materialize(sets.summaries.filter(f"size >= {min_size}"))
    duplicate_groups = (
        eligible.groupBy("content")
        .agg(F.min("id").alias("leader"), F.count("*").alias("copies"))
        .filter(f"copies > {MAX_UNGROUPED_DUPLICATES}")
    )
    if duplicate_groups.isEmpty():
        return find_pairs(eligible)

    with_leaders = materialize(
        HotKeys.find(eligible, "content")
        .lookup(eligible, duplicate_groups, "content", "left")
        .selectExpr("id", "size", "coalesce(leader, id) AS leader")
    )
    self_pairs = duplicate_groups.selectExpr(
        "leader AS src", "leader AS dst", "1D AS similarity"
    )
    leader_pairs = materialize(
        find_pairs(with_leaders.filter("id = leader")).union(self_pairs)
    )
    return _expand_duplicate_pairs(leader_pairs, with_leaders.select("leader", "id"))


def _verify_candidates(
    sets: PackedSets, blocking_keys: DataFrame, threshold: float
) -> DataFrame:
    """Compute the exact similarity of sets that share a blocking key and filter by ``threshold``."""
    smaller = blocking_keys.filter("as_smaller").selectExpr(
        "key", "id AS src", "size AS src_size"
    )
    larger = blocking_keys.filter("as_larger").selectExpr(
        "key", "id AS dst", "size AS dst_size"
    )
    candidates = materialize(
        tiled_join(smaller, larger, ["key"])
        .filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .filter(f"src_size / dst_size >= {threshold}D")
        .selectExpr(*ENDPOINT_COLUMNS, "src_size + dst_size AS sizes")
        .distinct()
    )
    return (
        sets.count_shared(
            candidates, HotKeys.find(candidates, *ENDPOINT_COLUMNS), "shared"
        )
        .selectExpr(
            "least(src, dst) AS src",
            "greatest(src, dst) AS dst",
            "shared / (sizes - shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}D")
    )


def _expand_duplicate_pairs(
    leader_pairs: DataFrame, group_members: DataFrame
) -> DataFrame:
    """Expand pairs of group representatives into member pairs, using a ``leader, id`` mapping."""
    src_expanded = materialize(
        tiled_join(leader_pairs, group_members.toDF("src", "a"), ["src"])
    )
    return (
        tiled_join(src_expanded, group_members.toDF("dst", "b"), ["dst"])
        .filter("src <> dst OR a < b")
        .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst", "similarity")
    )
