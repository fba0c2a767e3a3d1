"""Feature vector assembly and feature selection with Pearson's chi-squared test.

The test runs as two aggregations, so it has no limit on the number of distinct feature values.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.distributions import chi_square_survival
from citeweave.operators.features import FEATURES
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import create_local_df

# P-values are compared at this precision, so that floating-point noise cannot break a tie.
P_VALUE_DECIMALS = 8


class FeatureTestResult(NamedTuple):
    """The result of testing one feature for independence from the label."""

    slot: int
    feature: str
    statistic: float
    dof: int
    p_value: float


def feature_vector(feature_names: Sequence[str] = FEATURES) -> Column:
    """Combine the given features into one array of doubles."""
    return F.expr(f"array({', '.join(f'double({name})' for name in feature_names)})")


def assemble(
    df: DataFrame,
    handle_invalid: str = "error",
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Replace the given feature columns with the MLlib vector column ``features``.

    ``handle_invalid`` controls null features: raise (``error``), drop the row (``skip``) or use
    NaN (``keep``).
    """
    assembler = VectorAssembler(
        inputCols=list(feature_names),
        outputCol="features",
        handleInvalid=handle_invalid,
    )
    return assembler.transform(df).drop(*feature_names)


def validate_feature_count(top_k: int, feature_names: Sequence[str] = FEATURES) -> None:
    """Raise ``ValueError`` unless ``top_k`` is between 1 and the number of features."""
    if not 1 <= top_k <= len(feature_names):
        raise ValueError(
            f"the number of features to keep must be 1 to {len(feature_names)}, got {top_k}"
        )


def feature_slots(
    spark: SparkSession, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return a ``slot, feature`` lookup table for the given features."""
    return create_local_df(spark, enumerate(feature_names), "slot int, feature string")


def unpivot_features(
    df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Unpivot feature rows to long format: ``label, slot, value``."""
    return df.select(
        "label", F.posexplode(feature_vector(feature_names)).alias("slot", "value")
    )


def chi_square_statistics(cells: DataFrame) -> DataFrame:
    """Compute ``slot, categories, dof, row_count, statistic`` from a sparse contingency table.

    ``cells`` is a materialized table of ``slot, value, label, count`` in which all slots count the
    same rows. Summing each cell's squared count divided by the product of its marginal totals
    gives the statistic without enumerating the empty cells.
    """
    label_totals = materialize(
        cells.filter("slot = 0")
        .groupBy("label")
        .agg(F.sum("count").alias("label_rows"))
    )
    return (
        HotKeys.find(cells, "label")
        .lookup(cells, label_totals, "label")
        .groupBy("slot", "value")
        .agg(
            F.expr("sum(count) AS value_rows"),
            F.expr("sum(count / label_rows * count) squares"),
        )
        .groupBy("slot")
        .agg(
            F.count("*").alias("categories"),
            F.sum("value_rows").alias("row_count"),
            F.expr("greatest(sum(squares / value_rows) - 1, 0) AS contingency"),
        )
        .withColumn("dof", (F.col("categories") - 1) * (label_totals.count() - 1))
        .selectExpr(
            "slot",
            "categories",
            "dof",
            "row_count",
            "if(dof = 0, 0, row_count * contingency) AS statistic",
        )
    )


def rank_features(
    df: DataFrame, feature_names: Sequence[str] = FEATURES
) -> list[FeatureTestResult]:
    """Rank features by ascending p-value, treating every distinct value as a category.

    Ties are broken by the lower slot. ``df`` must have no null features.
    """
    cells = materialize(
        unpivot_features(df, feature_names).groupBy("slot", "value", "label").count()
    )
    stats_by_slot = {
        row.slot: (row.statistic, row.dof)
        for row in chi_square_statistics(cells).collect()
    }
    results = []
    for slot, name in enumerate(feature_names):
        statistic, dof = stats_by_slot.get(slot, (0.0, 0))
        p_value = round(chi_square_survival(statistic, dof), P_VALUE_DECIMALS)
        results.append(FeatureTestResult(slot, name, statistic, dof, p_value))
    return sorted(results, key=lambda result: (result.p_value, result.slot))


def ranking_table(
    spark: SparkSession, ranking: Sequence[FeatureTestResult], top_k: int = 1
) -> DataFrame:
    """Convert a ranking to a DataFrame with ``feature_rank``, flagging ``top_k`` as ``selected``."""
    return create_local_df(
        spark,
        [(*result, rank, rank <= top_k) for rank, result in enumerate(ranking, 1)],
        "slot int, feature string, statistic double, dof bigint, p_value double,"
        " feature_rank int, selected boolean",
    )


def with_selected_features(
    df: DataFrame,
    selected: Sequence[FeatureTestResult],
    feature_names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Replace the feature columns with the vectors ``features`` and ``selected_features``.

    The selected features are ordered by slot.
    """
    selected_vector = feature_vector([result.feature for result in sorted(selected)])
    vectors = {
        "features": feature_vector(feature_names),
        "selected_features": selected_vector,
    }
    return df.withColumns(vectors).drop(*feature_names)
