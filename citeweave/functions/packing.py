"""Pack multiple integer lists into a single ``array<int>``.

Each extra array or length column adds several incompressible bytes per row to a shuffle.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_INT = 2**31 - 1


def pack_lists(lists: str) -> Column:
    """Concatenate non-empty lists of 31-bit integers, marking each list's end with the sign bit."""
    marked_list = (
        f"transform(list, (n, i) -> if(i = size(list) - 1, n | ~{MAX_INT}, n))"
    )
    return F.expr(f"flatten(transform({lists}, list -> {marked_list}))")


def list_end_indices(packed: str) -> Column:
    """Return the index of each list's last element. Indices past the last list are meaningless."""
    return F.expr(f"filter(sequence(0, size({packed}) - 1), i -> {packed}[i] < 0)")


def clear_end_markers(packed: str) -> Column:
    """Clear the sign bit of every element in a packed array."""
    return F.expr(f"transform({packed}, n -> n & {MAX_INT})")


def unpack_lists(values: str, end_indices: str, start: int, count: int) -> Column:
    """Unpack the first ``count`` lists from ``clear_end_markers`` output, from index ``start``."""
    bounds = [str(start - 1), *(f"{end_indices}[{i}]" for i in range(count))]
    return F.array(
        *(F.expr(f"slice({values}, {a} + 2, {b} - ({a}))") for a, b in pairwise(bounds))
    )


def split_longs(values: str) -> Column:
    """Split each ``bigint`` in an array into its low and high 32 bits, in that order."""
    low_and_high = (
        "array(int(shiftright(shiftleft(n, 32), 32)), int(shiftright(n, 32)))"
    )
    return F.expr(f"flatten(transform({values}, n -> {low_and_high}))")


def combine_longs(packed: str, start: str) -> Column:
    """Reverse ``split_longs`` on the elements from index ``start`` to the end of the array."""
    tail = f"slice({packed}, {start} + 1, size({packed}))"
    long_value = f"shiftleft(bigint(tail[2 * i + 1]), 32) | (tail[2 * i] & {2**32 - 1})"
    longs = (
        f"transform(slice(tail, 1, shiftright(size(tail), 1)), (_, i) -> {long_value})"
    )
    return F.expr(f"transform(array({tail}), tail -> {longs})[0]")
