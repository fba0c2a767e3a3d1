"""Compute the fraction of pairs that are links, grouped by paper attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import normalize_name
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_both_endpoints,
    filter_binary_labels,
    year_gap,
)
from citeweave.runtime.skew import HotKeys


def by_year_gap(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute the link rate per signed year difference between the citing and the cited paper."""
    weighted_pairs = _weighted_pairs(pairs, papers, F.col("pub_year").alias("year"))
    return _aggregate_link_rates(weighted_pairs, year_gap().alias("year_gap"))


def link_rate_by_journal_pair(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    """Compute the link rate per ordered pair of normalised journal names."""
    weighted_pairs = _weighted_pairs(
        pairs, papers, normalize_name("journal").alias("journal")
    )
    return _aggregate_link_rates(weighted_pairs, "journal_from", "journal_to")


def _weighted_pairs(
    pairs: DataFrame, papers: DataFrame, attribute: Column
) -> DataFrame:
    """Join ``attribute`` to both endpoints. Duplicate paper rows add weight instead of extra rows."""
    value_counts = papers.groupBy("id", attribute).count()
    joined = join_on_both_endpoints(
        filter_binary_labels(pairs),
        value_counts,
        HotKeys.find(pairs, *ENDPOINT_COLUMNS),
    )
    return joined.withColumn("cases", F.expr("count_from * count_to"))


def _aggregate_link_rates(
    weighted_pairs: DataFrame, *group_keys: Column | str
) -> DataFrame:
    return (
        weighted_pairs.groupBy(*group_keys)
        .agg(
            F.expr("sum(cases) AS pair_count"),
            F.expr("sum(cases * label) AS link_count"),
        )
        .withColumn("link_rate", F.expr("link_count / pair_count"))
    )
