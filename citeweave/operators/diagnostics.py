"""Feature table diagnostics: distributions, correlations and predictive power."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.features import FEATURES
from citeweave.operators.metrics import LABEL_COUNTS, count_labels, roc_auc
from citeweave.operators.selection import (
    chi_square_statistics,
    feature_slots,
    unpivot_features,
)
from citeweave.operators.windows import with_running_totals
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import create_local_df

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def summarise_by_label(
    df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute counts, range, mean and sample standard deviation per feature and label."""
    summary = (
        unpivot_features(df, feature_names)
        .groupBy("slot", "label")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(value = 0) AS zero_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
    )
    return feature_slots(df.sparkSession, feature_names).join(summary, "slot")


def correlations(df: DataFrame, feature_names: Sequence[str] = FEATURES) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass; null if either feature is constant.

    ``df`` must not contain null features.
    """
    stddev_exprs = [
        f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
        for name in feature_names
    ]
    covariance_exprs = [
        f"struct({a} AS slot_a, {b} AS slot_b, '{feature_names[a]}' AS feature_a, '{feature_names[b]}' AS"
        f" feature_b, covar_pop({feature_names[a]}, {feature_names[b]}) AS covariance)"
        for a, b in itertools.combinations(range(len(feature_names)), 2)
    ]
    correlation = F.expr(
        "try_divide(covariance, deviations[slot_a] * deviations[slot_b])"
    )
    return (
        df.selectExpr(
            f"array({', '.join(covariance_exprs)}) AS couples",
            f"array({', '.join(stddev_exprs)}) deviations",
        )
        .selectExpr("inline(couples)", "deviations")
        .withColumn("correlation", correlation)
        .drop("covariance", "deviations")
    )


def rank_by_cramers_v(
    examples: DataFrame, feature_names: Sequence[str] = FEATURES, bins: int = 10
) -> DataFrame:
    """Rank features by Cramer's V between their exact quantile bins and a binary (0/1) label.

    On large inputs every p-value is 0. Cramer's V measures effect size, so it can still rank features.
    """
    label_counts = count_labels(
        unpivot_features(examples, feature_names), "slot", "value"
    )
    bin_expr = (
        f"{bins} * (links_below + non_links_below) div (links_total + non_links_total)"
    )
    contingency_table = materialize(
        with_running_totals(label_counts, "slot", "value", LABEL_COUNTS)
        .selectExpr(
            "slot",
            f"{bin_expr} AS value",
            "stack(2, 1, links, 0, non_links) AS (label, examples)",
        )
        .filter("examples > 0")
        .groupBy("slot", "value", "label")
        .agg(F.sum("examples").alias("count"))
    )
    effect_sizes = chi_square_statistics(contingency_table).selectExpr(
        "slot", "categories", "statistic", "sqrt(statistic / row_count)"
    )
    stats_by_slot = dict.fromkeys(range(len(feature_names)), (0, 0.0, None))
    stats_by_slot.update((slot, stats) for slot, *stats in effect_sizes.collect())
    ranked_slots = sorted(
        stats_by_slot,
        key=lambda slot: (-round(stats_by_slot[slot][-1] or 0.0, 8), slot),
    )
    return create_local_df(
        examples.sparkSession,
        [
            (slot, feature_names[slot], *stats_by_slot[slot], rank)
            for rank, slot in enumerate(ranked_slots, 1)
        ],
        "slot int, feature string, bins int, statistic double, cramers_v double, feature_rank int",
    )


def single_feature_auc(
    df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the exact ROC AUC of each individual feature, ignoring null values."""
    non_null_df = unpivot_features(df, feature_names).filter("value IS NOT NULL")
    label_counts = count_labels(non_null_df, "slot", F.col("value").alias("score"))
    return roc_auc(label_counts, feature_slots(df.sparkSession, feature_names))


def measure_feature_drift(
    labeled: DataFrame, candidates: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare two datasets per feature: value and null counts, and exact Kolmogorov-Smirnov distance."""
    datasets = ("labeled", "candidate")
    combined_df = labeled.selectExpr("0 AS label", *feature_names).union(
        candidates.selectExpr("1", *feature_names)
    )
    value_counts = materialize(
        unpivot_features(combined_df, feature_names)
        .groupBy("slot", "value")
        .agg(
            *(
                F.expr(f"count_if(label = {index}) AS {dataset}")
                for index, dataset in enumerate(datasets)
            )
        )
    )
    total_exprs = {
        f"{dataset}_{suffix}": F.expr(f"sum(if(value {predicate}, {dataset}, 0))")
        for dataset in datasets
        for suffix, predicate in (("values", "IS NOT NULL"), ("nulls", "IS NULL"))
    }
    totals = value_counts.groupBy("slot").agg(
        *(expr.alias(name) for name, expr in total_exprs.items())
    )
    cdf_diff = " - ".join(
        f"try_divide({dataset}_below + {dataset}, {dataset}_total)"
        for dataset in datasets
    )
    ks_distances = (
        with_running_totals(
            value_counts.filter("value IS NOT NULL"), "slot", "value", datasets
        )
        .groupBy("slot")
        .agg(F.expr(f"max(abs({cdf_diff})) AS ks_distance"))
    )
    summary = feature_slots(combined_df.sparkSession, feature_names).join(
        totals, "slot", "left"
    )
    return summary.fillna(0, list(total_exprs)).join(ks_distances, "slot", "left")


def sketch_features(
    df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's non-null count, approximate distinct count and approximate quantiles."""
    sketches = (
        unpivot_features(df, feature_names)
        .filter("value IS NOT NULL")
        .groupBy("slot")
        .agg(
            F.count("*").alias("value_count"),
            F.expr(
                "hll_sketch_estimate(hll_sketch_agg(xxhash64(value))) AS distinct_values"
            ),
            F.percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
        )
    )
    return (
        feature_slots(df.sparkSession, feature_names)
        .join(sketches, "slot", "left")
        .fillna(0, ["value_count", "distinct_values"])
        .withColumns({name: F.col("at")[index] for index, name in enumerate(QUANTILES)})
        .drop("at")
    )
