"""Compact Bloom filter signatures for integer arrays, using less than one byte per item.

A signature has no false negatives and rejects most items that are not in its array. Each item sets
a few bits in a single 64-bit word.
"""

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeweave.functions.expressions import ColumnOrName, bind_once

ITEMS_PER_WORD = 9

# Arrays that would need more words saturate the filter, raising its false positive rate.
MAX_WORDS = 64

# Prime moduli give a good distribution even for evenly spaced values, which ids often are.
BIT_MODULI = (53, 59, 61, 67)
WORD_MODULUS = 8191


def item_bit_masks(items: ColumnOrName) -> Column:
    """Return the mask of bits that each item of a ``bigint`` array sets in its word."""

    def build_mask(item: Column) -> Column:
        one = F.expr("1L")
        bits = (
            F.call_function("shiftleft", one, (item % m).cast("int"))
            for m in BIT_MODULI
        )
        return functools.reduce(lambda a, b: a.bitwiseOR(b), bits)

    return F.transform(items, build_mask)


def signature(items: ColumnOrName) -> Column:
    """Build an inverted Bloom filter of a ``bigint`` array: words hold the bits no item sets."""

    def build_filter(values: Column) -> Column:
        num_words = F.least(
            F.floor(F.size(values) / ITEMS_PER_WORD) + 1, F.lit(MAX_WORDS)
        )

        def build_word(word_indices: Column, index: Column) -> Column:
            masks = item_bit_masks(
                F.filter(values, lambda _, i: word_indices[i] == index)
            )
            return F.bitwise_not(
                F.aggregate(masks, F.expr("0L"), lambda a, b: a.bitwiseOR(b))
            )

        def build_words(word_indices: Column) -> Column:
            return F.transform(
                F.sequence(F.lit(0), num_words - 1),
                lambda index: build_word(word_indices, index),
            )

        return bind_once(
            bind_once(
                num_words, lambda n: F.transform(values, lambda x: _word_index(x, n))
            ),
            build_words,
        )

    return bind_once(items, build_filter)


def match_all_signature() -> Column:
    """Return a signature that matches every item."""
    return F.expr("array(0L)")


def admitted(items: ColumnOrName, item_marks: Column, words: Column) -> Column:
    """Return the items that pass the Bloom filter ``words``, given their ``item_bit_masks``."""

    def filter_items(num_words: Column) -> Column:
        return F.filter(
            items,
            lambda x, i: item_marks[i].bitwiseAND(words[_word_index(x, num_words)])
            == 0,
        )

    return bind_once(F.size(words).cast("bigint"), filter_items)


def select_member_weights(selected: str, members: str, weights: str) -> Column:
    """Return the weights of the ``selected`` members, or null to save space if all are 1."""
    selected_weights = F.expr(
        f"transform({selected}, member -> {weights}[array_position({members}, member) - 1])"
    )
    return bind_once(
        selected_weights, lambda values: F.when(F.array_max(values) > 1, values)
    )


def weighted_intersection_size(
    probe_items: str, probe_weights: str, members: str, weights: str
) -> Column:
    """Sum the minimum weight of each item present in both ``probe_items`` and ``members``."""
    member_weight = (
        f"coalesce(get({weights}, int(array_position({members}, item)) - 1), 0)"
    )
    probe_weight = f"coalesce(get({probe_weights}, place), 1)"
    min_weights = f"transform({probe_items}, (item, place) -> least({probe_weight}, {member_weight}))"
    return F.expr(
        f"coalesce(aggregate({min_weights}, 0L, (overlap, shared) -> overlap + shared), 0)"
    )


def _word_index(item: Column, words: Column) -> Column:
    return F.pmod(item % WORD_MODULUS, words)
