import pytest

from citeweave.graph.random_walks import rooted_pagerank
from citeweave.graph.structure import Graph
from citeweave.runtime.workspace import IterationState


def test_restarts_reduce_walk_count_but_preserve_total_weight(spark, monkeypatch):
    state_stats = []
    original_store = IterationState.store

    def store_and_record_stats(self, df):
        stored_df = original_store(self, df)
        state_stats.append(
            stored_df.selectExpr("count(*) / 500", "sum(weight) / 500").first()
        )
        return stored_df

    monkeypatch.setattr(IterationState, "store", store_and_record_stats)
    links = spark.range(20_000).selectExpr(
        "id % 2000 AS src", "pmod(xxhash64(id), 2000) AS dst"
    )
    pairs = spark.range(500).selectExpr("id AS src", "id + 500 AS dst")
    rooted_pagerank(pairs, Graph.of_pairs(links), restart=0.5, walks=96, tolerance=0.04)
    ((rows_per_root, weight_per_root),) = state_stats
    assert rows_per_root < 2 * 96 * 0.5**5
    assert weight_per_root == pytest.approx(1, abs=0.15)
