"""Test that pair features are computed exactly without shuffling the papers' full text."""

from citeweave.functions import signatures
from citeweave.operators import features
from tests.support import session_settings, measure_shuffle_bytes

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
}


def test_signature_has_no_false_negatives_and_few_false_positives(spark):
    sizes_df = spark.range(1).selectExpr(
        "explode(array(0, 1, 9, 80, 500, 5000)) AS size"
    )
    signatures_df = sizes_df.selectExpr(
        "size",
        "slice(sequence(-700L, 40000L, 7L), 1, size) AS own",
        "sequence(70000L, 76993L, 7L) AS others",
    ).withColumn("words", signatures.signature("own"))
    match_columns = (
        signatures.admitted(x, signatures.item_bit_masks(x), signatures_df.words)
        for x in ("own", "others")
    )
    for size, true_positives, false_positives in signatures_df.select(
        "size", *match_columns
    ).collect():
        assert len(true_positives) == size
        assert (
            len(false_positives) < 120
            or size > signatures.MAX_WORDS * signatures.ITEMS_PER_WORD
        )


def test_shuffle_bytes_per_pair_are_under_half_of_paper_token_hashes(spark):
    words_expr = "concat_ws(' ', transform(sequence(1, 400), i -> concat(if(i > 3, id, 0), 'x', i)))"
    papers_df = spark.range(400).selectExpr(
        "id",
        "2000 AS pub_year",
        *(f"'{field}' AS {field}" for field in ("title", "authors", "journal")),
        f"translate({words_expr}, '0123456789', 'abcdefghij') AS abstract",
    )
    pairs_df = spark.range(8_000).selectExpr(
        "id % 400 AS src", "(id + id div 400 + 1) % 400 AS dst"
    )
    rows = []
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        features_df = features.link_features(pairs_df, papers_df)
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: rows.extend(features_df.collect())
        )
    assert [row.abstract_intersection for row in rows] == [3] * 8_000
    assert shuffle_bytes / len(rows) < 400 * 8 / 2
