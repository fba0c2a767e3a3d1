"""Test lossless packing of the data shuffled between a pair's endpoints into a single array."""

import random
import string

import pytest
from pyspark.sql import functions as F

from citeweave.functions import packing
from citeweave.operators.features import with_paper_features
from citeweave.sources.tables import (
    CANDIDATE_PAIRS_SCHEMA,
    PAPERS_SCHEMA,
    create_local_df,
)
from tests.support import session_settings, measure_shuffle_bytes

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize(
    "numbers", [[], [0], [-1, 2**31, 2**32 - 1, -(2**63), 2**63 - 1]]
)
def test_packed_lists_and_trailing_longs_round_trip(spark, numbers):
    lists = [[0], [packing.MAX_INT, 0, 5], [packing.MAX_INT]]
    input_df = create_local_df(
        spark, [(lists, numbers)], "lists array<array<int>>, numbers array<bigint>"
    )
    packed = F.concat(
        F.expr("array(NULL, 7)"),
        packing.pack_lists("lists"),
        packing.split_longs("numbers"),
    )
    columns = {
        "ends": packing.list_end_indices("packed"),
        "plain": packing.clear_end_markers("packed"),
    }
    packed_df = input_df.select(packed.alias("packed")).withColumns(columns)
    actual = packed_df.select(
        packing.unpack_lists("plain", "ends", 2, 3),
        packing.combine_longs("packed", "ends[2] + 1"),
    )
    assert tuple(actual.first()) == (lists, numbers)


def test_paper_features_shuffle_counts_and_items_as_one_array(spark):
    # Synthetic papers with random text.
    rng = random.Random(0)

    def make_text():
        letters = rng.choices(
            string.ascii_lowercase + "AB    ", k=rng.choice((5, 20, 60, 150))
        )
        return "".join(letters)

    papers = [
        (paper, 2000, make_text(), make_text(), make_text(), make_text())
        for paper in range(3_000)
    ]
    pairs = [rng.sample(range(3_000), 2) for _ in range(12_000)]
    tables = create_local_df(spark, pairs, CANDIDATE_PAIRS_SCHEMA), create_local_df(
        spark, papers, PAPERS_SCHEMA
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert (
            measure_shuffle_bytes(spark, with_paper_features(*tables).toArrow)
            / len(pairs)
            < 314
        )
