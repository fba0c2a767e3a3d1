"""Test that feature extraction avoids redundant shuffles of pairs and adjacency lists."""

from collections import Counter
from functools import partial

from citeweave.operators.features import Featurizer
from tests.support import (
    rows_of,
    session_settings,
    get_shuffle_file_sizes,
    measure_shuffle_bytes,
)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def make_blank_papers_df(spark, count):
    fields = (
        f"'{field}' AS {field}" for field in ("title", "authors", "journal", "abstract")
    )
    return spark.range(count).selectExpr("id", "2000 AS pub_year", *fields)


def test_duplicate_pairs_are_aggregated_without_extra_shuffle(spark):
    pairs = spark.range(25_000).selectExpr("id % 200 AS src", "id div 200 % 100 AS dst")
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        df = Featurizer.prepare(
            make_blank_papers_df(spark, 200), pairs.filter("dst = 0")
        ).features(pairs)
        files_before = get_shuffle_file_sizes(spark)
        bytes_by_shuffle = Counter()
        assert Counter(row[:2] for row in df.collect()) == rows_of(pairs)
    for file, size in get_shuffle_file_sizes(spark).items():
        if file not in files_before:
            bytes_by_shuffle[file.name.split("_")[1]] += size
    assert sum(size > 50_000 for size in bytes_by_shuffle.values()) == 3


def test_hub_and_non_hub_pairs_share_one_adjacency_list_shuffle(spark):
    random_edges = spark.range(60_000).selectExpr(
        "id % 999 + 1 AS src", "pmod(hash(id), 999) + 1L"
    )
    edges = random_edges.toDF("src", "dst").union(
        spark.range(1, 400).selectExpr("id", "0L")
    )
    pairs = spark.range(4).selectExpr("id AS src", "id + 1 AS dst")
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        featurizer = Featurizer.prepare(make_blank_papers_df(spark, 5), edges)
        baseline_bytes = measure_shuffle_bytes(
            spark, featurizer.neighbours.chunks.repartition("id").toArrow
        )
        assert (
            measure_shuffle_bytes(spark, partial(rows_of, featurizer.features(pairs)))
            < 1.5 * baseline_bytes
        )
