"""Join paper attributes to the ``src`` and ``dst`` endpoints of pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.cleaning import TEXT_FIELDS
from citeweave.runtime.skew import HotKeys, salted_join

ENDPOINT_COLUMNS = ("src", "dst")
ENDPOINT_SUFFIXES = {"src": "_from", "dst": "_to"}
NO_HOT_KEYS = HotKeys()


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct ordered ``src, dst`` pairs."""
    return pairs.select(*ENDPOINT_COLUMNS).distinct()


def distinct_endpoint_ids(pairs: DataFrame) -> DataFrame:
    """Return the distinct ``id`` values that appear as either endpoint."""
    return pairs.selectExpr("explode(array(src, dst)) AS id").distinct()


def filter_binary_labels(pairs: DataFrame) -> DataFrame:
    """Keep rows labelled as a link (1) or a non-link (0)."""
    return pairs.filter("label IN (0, 1)")


def join_on_endpoint(
    pairs: DataFrame,
    attributes: DataFrame,
    endpoint: str,
    hot_keys: HotKeys,
    how: str = "inner",
    hot_facts: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join ``attributes`` by ``id`` to one endpoint, suffixing its columns ``_from`` or ``_to``.

    ``hot_keys`` holds the skewed ids in ``pairs``, and ``hot_facts`` those in ``attributes``.
    """
    renamed = attributes.toDF(
        *(
            endpoint if name == "id" else name + ENDPOINT_SUFFIXES[endpoint]
            for name in attributes.columns
        )
    )
    return salted_join(
        pairs,
        renamed,
        [endpoint],
        how,
        hot_keys.parts(endpoint),
        hot_facts.parts(endpoint),
    )


def join_on_both_endpoints(
    pairs: DataFrame,
    attributes: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    hot_facts: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join ``attributes`` to both endpoints, ``dst`` last to avoid reshuffling a hub's attributes."""
    joined = pairs
    for endpoint in ENDPOINT_COLUMNS:
        joined = join_on_endpoint(
            joined, attributes, endpoint, hot_keys, how, hot_facts
        )
    added_cols = [
        name + ENDPOINT_SUFFIXES[endpoint]
        for name in attributes.columns
        if name != "id"
        for endpoint in ENDPOINT_COLUMNS
    ]
    return joined.select(*pairs.columns, *added_cols)


def filter_incident_pairs(
    pairs: DataFrame, ids: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Keep pairs with at least one endpoint in ``ids``, which must be distinct."""
    flagged = join_on_both_endpoints(
        pairs, ids.selectExpr("id", "true AS touched"), hot_keys, "left"
    )
    return flagged.filter("touched_from OR touched_to").select(*pairs.columns)


def left_join_on_pair(
    df: DataFrame, attributes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join ``attributes``, which must be unique per ordered pair, preserving the row count."""
    added_cols = [name for name in attributes.columns if name not in ENDPOINT_COLUMNS]
    return hot_keys.lookup(df, attributes, ENDPOINT_COLUMNS, "left").select(
        *df.columns, *added_cols
    )


def denormalize_pairs(
    pairs: DataFrame, papers: DataFrame, ends: Sequence[str] = ENDPOINT_COLUMNS
) -> DataFrame:
    """Join paper years and text fields to pairs, one row per combination of matching paper rows."""
    hot_keys = HotKeys.find(pairs, *ends)
    hot_paper_keys = HotKeys.find(papers, "id")
    attributes = papers.withColumnRenamed("pub_year", "year")
    joined = pairs
    for endpoint in ends:
        joined = join_on_endpoint(
            joined, attributes, endpoint, hot_keys, hot_facts=hot_paper_keys
        )
    added_cols = [
        name + ENDPOINT_SUFFIXES[endpoint]
        for name in ("year", *TEXT_FIELDS)
        for endpoint in ends
    ]
    return joined.select(*pairs.columns, *added_cols)


def year_gap() -> Column:
    """Return ``year_from - year_to``, or null if either is null or the result overflows an int."""
    return F.expr("try_cast(bigint(year_from) - year_to AS int)")


def year_distance() -> Column:
    """Return the absolute year gap."""
    return F.expr("try_cast(abs(bigint(year_from) - year_to) AS int)")
