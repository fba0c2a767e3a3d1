"""Point-in-time graph features for reported pairs, as of each report's arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import ENDPOINT_COLUMNS, distinct_pairs
from citeweave.operators.sets import PackedSets
from citeweave.operators.windows import with_exclusive_prefix_sum
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize

MIN_TIMESTAMP = -(2**63)


def point_in_time_features(reports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute degrees, shared neighbours and adjacency for each report using only earlier links.

    Features use the links in ``pairs`` and those from reports received strictly earlier. Each
    vertex and reported pair has a timeline of neighbour additions, and each report looks up the
    running totals as of its timestamp. Neighbour sets are therefore intersected once per distinct
    pair, regardless of how often the pair is reported.
    """
    reports = materialize(
        reports.selectExpr(
            "report_id", *ENDPOINT_COLUMNS, "label", "unix_micros(received_at) AS at"
        ).distinct()
    )
    arcs = materialize(
        pairs.selectExpr(*ENDPOINT_COLUMNS, "label", f"{MIN_TIMESTAMP}L AS at")
        .unionByName(reports.drop("report_id"))
        .filter("label = 1 AND src <> dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (id, member)", "at")
        .groupBy("id", "member")
        .agg(F.min("at").alias("weight"))
    )
    hot_keys = HotKeys.find(reports, *ENDPOINT_COLUMNS)
    shared_neighbours = PackedSets.pack(arcs).list_shared(
        distinct_pairs(reports.filter("src <> dst")), hot_keys
    )

    # A vertex's timeline is keyed by the self-pair (id, id).
    neighbour_events = (
        shared_neighbours.selectExpr(
            *ENDPOINT_COLUMNS, "greatest(weight_from, weight_to) AS at"
        )
        .union(arcs.select("id", "id", "weight"))
        .groupBy(*ENDPOINT_COLUMNS, "at")
        .agg(F.count("*").alias("gained"))
    )
    as_of_lookups = reports.selectExpr(
        "stack(3, 0, src, src, 1, dst, dst, 2, src, dst) AS (question, src, dst)",
        "at",
        "0L AS gained",
        "report_id",
    )
    timelines = materialize(
        as_of_lookups.unionByName(neighbour_events, allowMissingColumns=True)
    )
    running_totals = with_exclusive_prefix_sum(
        timelines, ENDPOINT_COLUMNS, ["at", "gained", "report_id"], "gained", "total"
    )
    grouped_by_report = running_totals.filter("gained = 0").groupBy("report_id")
    as_of_counts = grouped_by_report.pivot("question", [0, 1, 2]).max("total")
    return (
        hot_keys.lookup(
            reports, arcs.toDF(*ENDPOINT_COLUMNS, "since"), ENDPOINT_COLUMNS, "left"
        )
        .join(
            as_of_counts.toDF("report_id", "of_src", "of_dst", "shared_neighbours"),
            "report_id",
        )
        .withColumn("already_linked", F.expr("(since < at) IS TRUE"))
        .selectExpr(
            "report_id",
            *ENDPOINT_COLUMNS,
            "label",
            "of_src - int(already_linked) AS degree_from",
            "of_dst - int(already_linked) AS degree_to",
            "shared_neighbours",
            "already_linked",
        )
    )
