"""Data quality checks for input defects that would drop, duplicate or corrupt feature rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.cleaning import TEXT_FIELDS
from citeweave.operators.pairs import ENDPOINT_COLUMNS, join_on_both_endpoints
from citeweave.runtime.skew import HotKeys


def row_counts(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``input_name, row_count`` for each named table."""
    return _union_all(
        df.select(F.lit(name).alias("input_name"), F.count("*").alias("row_count"))
        for name, df in inputs.items()
    )


def audit_inputs(papers: DataFrame, pair_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of data quality metrics for the papers and one for each pair table."""
    stats_by_input = {"papers": _paper_key_stats(papers)}
    stats_by_input.update(
        (name, _pair_key_stats(pairs, papers)) for name, pairs in pair_tables.items()
    )
    return _union_all(
        _summarise_key_stats(name, key_stats)
        for name, key_stats in stats_by_input.items()
    )


def find_unmatched_pairs(
    papers: DataFrame, pair_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's distinct pairs that have an endpoint missing from ``papers``."""
    return _union_all(
        _pair_key_stats(pairs, papers)
        .filter("missing IS NOT NULL")
        .select(
            F.lit(name).alias("input_name"), *ENDPOINT_COLUMNS, "missing", "row_count"
        )
        for name, pairs in pair_tables.items()
    )


def with_missing_endpoint(
    pairs: DataFrame, papers: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``missing``: the unmatched endpoint (``src``, ``dst`` or ``both``), or null if none."""
    paper_ids = papers.select("id").distinct().withColumn("known", F.lit(True))
    return join_on_both_endpoints(pairs, paper_ids, hot_keys, "left").selectExpr(
        *pairs.columns,
        "CASE WHEN known_from AND known_to THEN NULL WHEN known_to THEN 'src'"
        " WHEN known_from THEN 'dst' ELSE 'both' END AS missing",
    )


def _paper_key_stats(papers: DataFrame) -> DataFrame:
    completeness_checks = [
        "id IS NOT NULL",
        "pub_year IS NOT NULL",
        *(f"{f} <> ''" for f in TEXT_FIELDS),
    ]
    # Compare rows by hash to avoid shuffling the text columns.
    row_hash = F.sha2(F.to_json(F.struct(*papers.columns)), 256)
    return (
        papers.groupBy("id", row_hash)
        .agg(
            F.count("*").alias("copies"),
            F.expr(f"count_if({' AND '.join(completeness_checks)}) AS complete"),
        )
        .groupBy("id")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr("count(*) > 1 AS conflicting"),
            F.expr("sum(copies - complete) AS incomplete_rows"),
        )
        .selectExpr(
            "*",
            "id IS NOT NULL AS keyed",
            "false AS self",
            "NULL AS missing",
            "0 AS odd_labels",
        )
    )


def _pair_key_stats(pairs: DataFrame, papers: DataFrame) -> DataFrame:
    label_expr = "label" if "label" in pairs.columns else "0"
    key_stats = pairs.groupBy(*ENDPOINT_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.expr(f"min({label_expr}) < max({label_expr}) AS conflicting"),
        F.expr(f"count_if({label_expr} NOT IN (0, 1)) AS odd_labels"),
    )
    return with_missing_endpoint(
        key_stats, papers, HotKeys.find(pairs, *ENDPOINT_COLUMNS)
    ).selectExpr("*", "true AS keyed", "src = dst AS self", "0 AS incomplete_rows")


def _summarise_key_stats(input_name: str, key_stats: DataFrame) -> DataFrame:
    metric_exprs = {
        "row_count": "row_count",
        "distinct_keys": "int(keyed)",
        "repeated_keys": "int(keyed AND row_count > 1)",
        "conflicting_keys": "int(keyed AND conflicting)",
        "incomplete_rows": "incomplete_rows",
        "self_pairs": "if(self, row_count, 0)",
        "unmatched_rows": "if(missing IS NULL, 0, row_count)",
        "odd_labels": "odd_labels",
    }
    return key_stats.select(
        F.lit(input_name).alias("input_name"),
        *(
            F.expr(f"coalesce(sum({expr}), 0) AS {metric}")
            for metric, expr in metric_exprs.items()
        ),
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
