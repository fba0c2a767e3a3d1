"""Test that jobs make a single pass over the papers and keep per-pair shuffle volume low."""

import random
import string
from functools import partial
from unittest.mock import Mock, create_autospec

import pytest
from citeweave.graph.multigraph import with_common_neighbours
from citeweave.operators import features
from citeweave.operators.features import PaperProfiles
from citeweave.plans import analysis, ingest
from citeweave.runtime import clustering
from citeweave.runtime.workspace import scratch_scope
from citeweave.sources.tables import (
    CANDIDATE_PAIRS_SCHEMA,
    PAPERS_SCHEMA,
    Tables,
    create_local_df,
)
from citeweave.streaming.features import ReportScoringJob
from tests.awkward_data import write_tables
from tests.support import (
    assert_matches_sql,
    rows_of,
    session_settings,
    measure_shuffle_bytes,
)

CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "128",
}
PAPER_COUNT, PAIR_COUNT = 500, 20_000


@pytest.fixture(scope="module")
def dense(spark, tmp_path_factory):
    """Return tables of synthetic papers with random text, each in about 80 random pairs."""
    rng = random.Random(0)

    def make_text(num_words):
        return " ".join(
            "".join(rng.choices(string.ascii_letters, k=8)) for _ in range(num_words)
        )

    papers = [
        (i, 2000 + i % 20, *map(make_text, (4, 2, 2, 12))) for i in range(PAPER_COUNT)
    ]
    pairs = [(*rng.sample(range(PAPER_COUNT), 2), i % 2) for i in range(PAIR_COUNT)]
    folder = write_tables(
        tmp_path_factory.mktemp("dense"), papers=papers, labeled_pairs=pairs
    )
    return Tables(spark, folder)


def measure_shuffle_bytes_per_pair(spark, action):
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return measure_shuffle_bytes(spark, action) / PAIR_COUNT


def test_link_features_do_not_shuffle_lengths_or_unit_weights(spark, dense):
    df = features.link_features(dense.labeled_pairs, dense.papers)
    assert measure_shuffle_bytes_per_pair(spark, df.toArrow) < 325


@pytest.fixture
def passes(monkeypatch):
    """Spy on ``PaperProfiles.compare`` to count the passes over the paper profiles."""
    compare_spy = create_autospec(
        PaperProfiles.compare, side_effect=PaperProfiles.compare
    )
    monkeypatch.setattr(PaperProfiles, "compare", compare_spy)
    return compare_spy


def test_feature_drift_computes_both_datasets_in_one_pass(spark, awkward_dir, passes):
    assert_matches_sql(
        analysis.feature_drift(spark, awkward_dir), awkward_dir, "feature_drift"
    )
    assert passes.call_count == 1


@pytest.mark.usefixtures("tight_limits")
def test_pair_of_hub_and_isolated_paper_is_not_dropped(spark):
    papers = create_local_df(
        spark, [(paper, 2000, *"abcd") for paper in (0, 99)], PAPERS_SCHEMA
    )
    edges = spark.range(1, 60).selectExpr("id AS src", "0L AS dst")
    pairs = create_local_df(spark, [(0, 99), (99, 0)], CANDIDATE_PAIRS_SCHEMA)
    df = features.link_features(pairs, papers, edges).select(
        "src", "dst", "common_neighbours"
    )
    assert sorted(df.collect()) == [(0, 99, 0), (99, 0, 0)]


def test_streaming_job_materializes_profiles_once_on_second_batch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    materialize_spy = Mock(wraps=features.materialize_clustered)
    monkeypatch.setattr(features, "materialize_clustered", materialize_spy)
    monkeypatch.setattr(clustering, "MAX_LISTED_IDS", 2)
    tables = Tables(spark, awkward_dir)
    call_counts = []
    job = ReportScoringJob(
        tables.papers, tables.labeled_pairs, str(tmp_path), "decision_tree"
    )
    for version in (1, 2, 3):
        with scratch_scope(spark):
            job.store(tables.pair_reports, version)
        call_counts.append(materialize_spy.call_count)
    assert call_counts == [0, 2, 2]
    first, *rest = (rows_of(job.predictions.changes(version)) for version in (1, 2, 3))
    assert first and rest == [first, first]


def test_file_job_reuses_computed_features_for_scoring(spark, awkward_dir, passes):
    predictions_df = ingest.predict_links_from_files(spark, awkward_dir)
    assert not predictions_df.filter("pair_set = 'candidate' AND scorable").isEmpty()
    assert passes.call_count == 1


def test_common_neighbours_do_not_shuffle_full_adjacency_lists(spark, dense):
    df = with_common_neighbours(dense.labeled_pairs, dense.labeled_pairs)
    assert measure_shuffle_bytes_per_pair(spark, df.toArrow) < 260


@pytest.mark.parametrize(("listed", "is_hot"), [(3, False), (101, True)])
def test_legacy_features_rebalance_only_for_hot_pairs(
    spark, monkeypatch, listed, is_hot
):
    unfold_spy = Mock(wraps=features.unfold_copies)
    monkeypatch.setattr(features, "unfold_copies", unfold_spy)
    papers = create_local_df(
        spark, [(paper, 2000, *"abcd") for paper in (1, 2)], PAPERS_SCHEMA
    )
    pairs = create_local_df(spark, [(1, 2)] * listed, CANDIDATE_PAIRS_SCHEMA)
    assert len(features.legacy_link_features(pairs, papers).toArrow()) == listed**2
    assert unfold_spy.call_args.kwargs.get("rebalance", True) == is_hot
