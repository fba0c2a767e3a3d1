"""Unsupervised link prediction with k-means clustering."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.models.classifiers import SEED
from citeweave.operators.features import FEATURES, JACCARD_FEATURES
from citeweave.runtime.workspace import materialize

GRAPH_FEATURE = "common_neighbours"


def cluster_pairs(df: DataFrame) -> DataFrame:
    """Split pairs into two k-means clusters and add a binary ``prediction`` column.

    The cluster with the higher mean number of common neighbours is labelled 1. ``df`` must not
    contain null features.
    """
    df = materialize(df)
    if df.isEmpty():
        return df.withColumn("prediction", F.lit(0))
    scaled_df = _with_scaled_features(df)
    model = KMeans(k=2, seed=SEED, tol=0.02, predictionCol="cluster").fit(scaled_df)
    clustered_df = model.transform(scaled_df)
    cluster_means = (
        clustered_df.groupBy("cluster")
        .agg(F.avg(GRAPH_FEATURE).alias("mean"))
        .collect()
    )
    positive_cluster = max(
        cluster_means, key=lambda row: (row.mean, row.cluster)
    ).cluster
    return clustered_df.selectExpr(
        *df.columns, f"int(cluster = {positive_cluster}) AS prediction"
    )


def _with_scaled_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector where the graph feature's variance equals all others' combined.

    With equal weights, the nine correlated paper features would cluster pairs by journal or text
    length. Counts are log-transformed to stop a few high-degree nodes forming their own cluster.
    """
    feature_exprs = [
        name if name in JACCARD_FEATURES else f"log1p({name})" for name in FEATURES
    ]
    weights = [
        math.sqrt(len(FEATURES) - 1) if name == GRAPH_FEATURE else 1
        for name in FEATURES
    ]
    stddevs = df.selectExpr(*(f"stddev_pop({expr})" for expr in feature_exprs)).first()
    scaled_sql = ", ".join(
        f"{expr} * {weight / stddev if stddev > 1e-12 else 0}D"
        for expr, weight, stddev in zip(feature_exprs, weights, stddevs, strict=True)
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({scaled_sql})")))
