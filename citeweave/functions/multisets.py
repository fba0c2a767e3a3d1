"""Multiset intersection size: the sum of the minimum count of each value.

``array_intersect`` ignores duplicates, so each multiset is encoded once per paper in a form that is
cheap to intersect for every pair containing that paper.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName, bind_once

# Frequent characters are counted in fixed slots; all others are stored individually.
# Each group has at most 31 slots. The second group has lower counts, so it needs fewer bits.
COMMON_CHARACTERS = "abcdefghijklmnopqrstuvwxyz ,."
OCCASIONAL_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ:;?'-"


def encode_multiset(items: ColumnOrName, *seeds: Column) -> Column:
    """Encode an array as distinct integers: a value with hash h and count c maps to h .. h + c - 1.

    Hashes have 63 bits, so about one in 10**13 pairs of thousand-word texts has a collision.
    Arrays encoded with different ``seeds`` do not intersect.
    """

    def encode_runs(sorted_hashes: Column) -> Column:
        run_boundaries = F.filter(
            F.sequence(F.lit(0), F.size(sorted_hashes)),
            lambda i: ~F.get(sorted_hashes, i - 1).eqNullSafe(F.get(sorted_hashes, i)),
        )

        def expand_runs(bounds: Column) -> Column:
            return F.transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda end, i: _consecutive_integers(
                    sorted_hashes[bounds[i]], end - bounds[i]
                ),
            )

        return F.flatten(bind_once(run_boundaries, expand_runs))

    hashes = F.transform(items, lambda item: F.shiftright(F.xxhash64(*seeds, item), 1))
    return bind_once(F.sort_array(hashes), encode_runs)


def multiset_intersection_size(left: str, right: str) -> Column:
    """Return the intersection size of two ``encode_multiset`` arrays, given as SQL expressions."""
    return F.expr(f"size(array_intersect({left}, {right}))")


def encode_character_counts(text: ColumnOrName, *seeds: Column) -> Column:
    """Encode a text's code points for ``character_jaccard``. Return null for null or empty text.

    The ``common`` and ``occasional`` fields hold the counts of those characters as bit planes.
    ``rare`` holds the remaining ``rare_count`` characters, encoded by ``encode_multiset``.
    """

    def encode(uncommon_chars: Column) -> Column:
        def build_struct(rare_chars: Column) -> Column:
            return F.struct(
                F.size(rare_chars).alias("rare_count"),
                _encode_bit_planes(text, COMMON_CHARACTERS).alias("common"),
                _encode_bit_planes(uncommon_chars, OCCASIONAL_CHARACTERS).alias(
                    "occasional"
                ),
                encode_multiset(rare_chars, *seeds).alias("rare"),
            )

        rare_pattern = F.lit(f"[^{OCCASIONAL_CHARACTERS}]")
        return bind_once(
            F.regexp_extract_all(uncommon_chars, rare_pattern, 0), build_struct
        )

    remaining_text = F.regexp_replace(text, f"[{COMMON_CHARACTERS}]+", "")
    return F.when(F.octet_length(text) > 0, bind_once(remaining_text, encode))


def character_jaccard(left: str, right: str) -> Column:
    """Compute the Jaccard similarity of two texts encoded by ``encode_character_counts``.

    Both arguments are SQL expressions.
    """
    rare_counts = F.expr(f"bigint({left}.rare_count) + {right}.rare_count")
    packed_sums = (
        multiset_intersection_size(f"{left}.rare", f"{right}.rare") * F.lit(2**32)
        + rare_counts
    )
    for group in ("common", "occasional"):
        packed_sums += _sum_minima_and_totals(f"{left}.{group}", f"{right}.{group}")

    def compute_similarity(packed: Column) -> Column:
        intersection_size = F.shiftright(packed, 32)
        total_length = packed.bitwiseAND(2**32 - 1)
        return intersection_size / (total_length - intersection_size)

    return bind_once(packed_sums, compute_similarity)


def _encode_bit_planes(text: ColumnOrName, characters: str) -> Column:
    """Encode a text's character counts as bit planes: element k holds bit k of every count."""

    def build_planes(counts: Column) -> Column:
        def build_plane(k: Column) -> Column:
            def append_bit(acc: Column, count: Column) -> Column:
                bit = F.call_function("shiftright", count, k).bitwiseAND(1)
                return F.shiftleft(acc, 1).bitwiseOR(bit)

            return F.aggregate(counts, F.lit(0), append_bit)

        return F.transform(
            F.sequence(F.lit(0), F.length(F.bin(F.array_max(counts))) - 1), build_plane
        )

    def count_occurrences(char: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, char))

    return bind_once(
        F.transform(F.split(F.lit(characters), ""), count_occurrences), build_planes
    )


def _sum_minima_and_totals(left: str, right: str) -> Column:
    """Sum the element-wise minimum counts into the high 32 bits and all counts into the low 32.

    The counts are given as bit planes. The most significant plane in which two counts differ
    determines which is ``greater``. If it is the left count, flipping its differing bits gives the
    minimum.
    """
    planes = f"""zip_with({left}, {right}, (a, b) ->
        struct(coalesce(a, 0) AS own, coalesce(a ^ b, a, b) AS differ))"""
    return F.expr(f"""transform(array({planes}), planes -> aggregate(
            planes,
            0,
            (greater, plane) -> greater ^ ((greater ^ plane.own) & plane.differ),
            greater -> aggregate(reverse(planes), 0L, (above, plane) ->
                shiftleft(above, 1)
                + shiftleft(bigint(bit_count(plane.own ^ (plane.differ & greater))), 32)
                + (bit_count(plane.own) + bit_count(plane.own ^ plane.differ)))
        ))[0]""")


def _consecutive_integers(start: Column, count: Column) -> Column:
    return F.sequence(start, start + (count - 1))
