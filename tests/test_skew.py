import pytest
from pyspark.sql import functions as F

from citeweave.operators import sets
from citeweave.operators.copies import MAX_COPIES_PER_CHUNK, apply_to_distinct_rows
from citeweave.plans import features
from citeweave.runtime import settings
from citeweave.runtime.skew import MAX_HOT_KEYS, HotKeys, salted_join, tiled_join
from tests.awkward_data import write_tables
from tests.support import rows_of, session_settings

pytestmark = pytest.mark.usefixtures("tight_limits")


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    return spark.range(3_000).selectExpr("id AS row", "if(id % 10 = 0, id, -1) AS key")


def test_only_frequent_keys_are_hot(skewed):
    assert HotKeys.find(skewed, "key").ids == (-1,)
    assert HotKeys.find(skewed, "row").ids == ()
    assert HotKeys.find(skewed.filter("row = 7"), "row", growth=11).ids == (7,)


def test_find_with_copies_distinguishes_hot_keys_from_duplicate_rows(skewed):
    hot_keys = HotKeys.find(skewed, "key")
    assert HotKeys.find_with_copies(skewed, "key") == (hot_keys, False)
    assert HotKeys.find_with_copies(skewed.drop("row"), "key") == (hot_keys, True)


def test_salt_count_is_proportional_to_row_count(spark):
    counts_df = spark.sql("VALUES (1L, 11), (2L, 500)")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert HotKeys.from_counts(counts_df).salts == {1: 3, 2: 100}


@pytest.mark.parametrize(
    "query", [features.pair_tfidf_cosine, features.pair_normalised_overlap]
)
def test_common_terms_in_sharded_hub_abstract_are_salted(
    spark, tmp_path, monkeypatch, query
):
    papers = [(0, 2000, "t", "a", "j", " ".join(f"w{i}" for i in range(80)))]
    papers += [
        (paper_id, 2000, "t", "a", "j", f"w1 w{paper_id}") for paper_id in range(1, 200)
    ]
    data_dir = write_tables(
        tmp_path, papers=papers, labeled_pairs=[(i, 0, 1) for i in range(1, 200)]
    )
    key_stats = []

    def salted_join_spy(left, right, on, how, parts):
        grouped = left.withColumn(
            "parts", F.lit(1 if parts is None else parts)
        ).groupBy(*on)
        key_stats.extend(
            grouped.agg(F.count("*").alias("rows"), F.max("parts")).collect()
        )
        return salted_join(left, right, on, how, parts)

    monkeypatch.setattr(sets, "salted_join", salted_join_spy)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        query(spark, data_dir)
    assert max(num_rows for *_, num_rows, _ in key_stats) == 199
    assert max(
        num_rows / num_salts for *_, num_rows, num_salts in key_stats
    ) <= settings.get_hot_key_threshold(spark)


def test_hot_key_count_is_capped(spark):
    df = spark.range(40_000).selectExpr("id % 2000 AS key")
    assert len(HotKeys.find(df, "key").ids) == MAX_HOT_KEYS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(-1, 1_000).selectExpr("id AS key", "id * 2 AS value")
    salted_df = HotKeys.find(skewed, "key").lookup(skewed, lookup_df, "key", how)
    assert rows_of(salted_df) == rows_of(skewed.join(lookup_df, "key", how))


def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-1, 3_000).selectExpr("id + 0 AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.9
        assert (
            max_partition_fraction(
                HotKeys.find(skewed, "key").lookup(skewed, lookup_df, "key")
            )
            < 0.2
        )


def test_outer_join_rejects_right_side_salting(skewed):
    with pytest.raises(ValueError, match="inner"):
        salted_join(skewed, skewed, ["key"], "left", right_parts=F.lit(2))


def test_tiled_join_matches_plain_join_and_balances_partitions(spark):
    left_df = spark.range(150).selectExpr("id AS a", "greatest(id, 119) AS key")
    right_df = spark.range(150).selectExpr("id AS b", "greatest(id, 119) AS key")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        tiled_df = tiled_join(left_df, right_df, ["key"])
        assert rows_of(tiled_df) == rows_of(left_df.join(right_df, "key"))
        assert max_partition_fraction(tiled_df) < 0.2


def test_duplicate_rows_are_computed_once_and_spread_across_partitions(spark):
    num_duplicates = 40 * MAX_COPIES_PER_CHUNK + 7

    def add_doubled_column(distinct_df, hot_keys):
        assert distinct_df.count() == 1 and hot_keys.ids == (5,)
        return distinct_df.withColumn("doubled", F.col("key") * 2)

    duplicates_df = spark.range(num_duplicates).selectExpr("id * 0 + 5 AS key")
    result_df = apply_to_distinct_rows(duplicates_df, add_doubled_column, ["key"])
    assert result_df.groupBy("key", "doubled").count().collect() == [
        (5, 10, num_duplicates)
    ]
    assert max_partition_fraction(result_df) < 0.5
