"""Incremental common-neighbour scores for candidate pairs in a growing graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.graph.multigraph import symmetrize_edges
from citeweave.graph.structure import Graph, undirected_edges, with_membership_flag
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    distinct_pairs,
    distinct_endpoint_ids,
)
from citeweave.operators.sets import PackedSets
from citeweave.runtime.clustering import IdFilter
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import CANDIDATE_PAIRS_SCHEMA
from citeweave.streaming.feed import ReportStreamJob


class CandidateNeighboursJob(ReportStreamJob):
    """Appends reported links to ``edges`` and upserts the changed scores into ``scores``.

    ``edges`` stores each edge in both directions and ``candidates`` stores each pair under both
    endpoints. Both are clustered by id, so a batch reads only rows for the papers it references.
    Adding an edge is idempotent, so the stream needs no deduplication state for report ids.
    """

    def __init__(self, pairs: DataFrame, candidates: DataFrame, folder: str) -> None:
        super().__init__(pairs.sparkSession, folder)
        scores_schema = f"{CANDIDATE_PAIRS_SCHEMA}, shared_before bigint, shared_after bigint, linked boolean"
        self.edges = self._table("edges", CANDIDATE_PAIRS_SCHEMA, clustered_by="src")
        self.candidates = self._table(
            "candidates", f"id bigint, {CANDIDATE_PAIRS_SCHEMA}", (), "id"
        )
        self.scores = self._table(
            "scores", scores_schema, key=ENDPOINT_COLUMNS, clustered_by="src"
        )
        self.hot = HotKeys.find(candidates, *ENDPOINT_COLUMNS) | HotKeys.find(
            pairs, *ENDPOINT_COLUMNS
        )
        if not self.scores.has(0):
            self._create(Graph.of_links(pairs), materialize(distinct_pairs(candidates)))

    def transform(self, reports_df: DataFrame) -> DataFrame:
        return reports_df.filter("label = 1 AND src <> dst").select(*ENDPOINT_COLUMNS)

    def store(self, batch_df: DataFrame, version: int) -> None:
        endpoint_filter = IdFilter.of(distinct_endpoint_ids(batch_df))
        existing_edges_df = endpoint_filter.rows_of(
            self.edges.read(version - 1), "src", self.hot
        )
        incident_edges_df = materialize(
            existing_edges_df.withColumn("is_new", F.lit(False))
            .union(
                symmetrize_edges(undirected_edges(batch_df)).withColumn(
                    "is_new", F.lit(True)
                )
            )
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.min("is_new").alias("is_new"))
        )
        new_edges_df = incident_edges_df.filter("is_new").select(*ENDPOINT_COLUMNS)
        self.edges.commit(version, new_edges_df)

        # A pair can only gain a common neighbour that appears in the batch, and only via a new edge.
        affected_pairs_df = distinct_pairs(
            endpoint_filter.rows_of(self.candidates.read(), "id", self.hot)
        )
        gained_count = F.expr("count_if(weight_from OR weight_to) AS gained")
        deltas_df = PackedSets.pack(
            incident_edges_df.toDF("member", "id", "weight")
        ).aggregate_shared(materialize(affected_pairs_df), self.hot, gained_count)
        changes_df = materialize(
            with_membership_flag(deltas_df, new_edges_df, "joined").filter(
                "gained > 0 OR joined"
            )
        )
        changed_src_filter = IdFilter.of(changes_df.select("src").distinct())
        updated_scores_df = (
            self.scores.read(version - 1, changed_src_filter.pushed("src"))
            .join(changes_df, list(ENDPOINT_COLUMNS))
            .withColumn("shared_after", F.expr("shared_after + gained"))
            .withColumn("linked", F.expr("linked OR joined"))
        )
        self.scores.commit(version, updated_scores_df)

    def result(self) -> DataFrame:
        return self.scores.read()

    def _create(self, graph: Graph, candidates: DataFrame) -> None:
        self.edges.commit(0, graph.arcs.toDF(*ENDPOINT_COLUMNS))
        self.candidates.commit(
            0, candidates.withColumn("id", F.explode(F.array(*ENDPOINT_COLUMNS)))
        )
        shared_counts_df = graph.neighbours.count_shared(
            candidates, self.hot, "shared_after"
        )
        scores_df = graph.with_linked(shared_counts_df)
        self.scores.commit(
            0, materialize(scores_df.selectExpr("*", "shared_after AS shared_before"))
        )
