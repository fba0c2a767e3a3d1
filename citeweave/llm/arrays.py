"""Array expressions that scale to rows with very large arrays."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName, bind_once

# Appending to an array copies it, and indexing into a string scans it from the start. To limit
# that cost, both operations are done in blocks of this many elements.
BLOCK_SIZE = 256


def prefix_scan(
    values: ColumnOrName, merge: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the cumulative results of ``merge`` over an integer array, with a leading 0."""

    def scan_value(acc: Column, value: Column) -> Column:
        return F.array_append(acc, merge(F.element_at(acc, -1), value))

    def scan_block(acc: Column, block: Column) -> Column:
        scanned = F.aggregate(block, F.slice(acc, -1, 1), scan_value)
        return F.concat(acc, F.slice(scanned, 2, BLOCK_SIZE))

    return F.aggregate(_split_into_blocks(values), F.array(F.lit(0)), scan_block)


def extract_substrings(text: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the substring for each ``start, end`` span.

    Offsets are in code points. Both starts and ends must be in ascending order.
    """

    def extract_block(source: Column, block: Column) -> Column:
        block_start = block[0].start
        block_end = F.element_at(block, -1).end
        return bind_once(
            F.substring(source, block_start + 1, block_end - block_start),
            lambda segment: F.transform(
                block,
                lambda s: F.substring(
                    segment, s.start - block_start + 1, s.end - s.start
                ),
            ),
        )

    blocks = _split_into_blocks(spans)
    return bind_once(
        text,
        lambda source: F.flatten(
            F.transform(blocks, lambda b: extract_block(source, b))
        ),
    )


def span(start: Column, end: Column) -> Column:
    """Build a ``start, end`` struct, where ``end`` is exclusive."""
    return F.struct(start.alias("start"), end.alias("end"))


def _split_into_blocks(values: ColumnOrName) -> Column:
    def split(items: Column) -> Column:
        slots = F.array_repeat(F.lit(0), F.ceil(F.size(items) / BLOCK_SIZE).cast("int"))
        return F.transform(
            slots, lambda _, i: F.slice(items, i * BLOCK_SIZE + 1, BLOCK_SIZE)
        )

    return bind_once(values, split)
