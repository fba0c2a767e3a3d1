"""Test that every query with a SQL definition returns exactly the same result as its SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from citeweave.plans import registry
from tests.awkward_data import write_tables
from tests.support import (
    LOW_THRESHOLD_SETTINGS,
    assert_matches_sql,
    assert_tables_equal,
    run_sql,
    session_settings,
)

QUERIES = registry.get_queries()
SQL_QUERY_NAMES = list(registry.load_sql_definitions())


@pytest.fixture(scope="module", params=["sample", "dirty and split"])
def runs(request, spark, small_dir, awkward_dir):
    """Run the selected queries in a thread pool and return the data directory and futures by query name."""
    data_dir, conf = (
        (small_dir, {})
        if request.param == "sample"
        else (awkward_dir, LOW_THRESHOLD_SETTINGS)
    )
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    selected_names = [
        params["name"] for params in test_params if params["runs"] == request.param
    ]

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    with session_settings(spark, conf), ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in selected_names}
    return data_dir, futures


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql(runs, name):
    data_dir, futures = runs
    assert_tables_equal(futures[name].result(), run_sql(data_dir, registry.sql(name)))


@pytest.mark.parametrize(
    "name",
    [
        "input_audit",
        "load_labeled_pairs",
        "train_test_split",
        "feature_auc",
        "feature_correlations",
        "common_neighbour_thresholds",
        "recommendation_recall",
        "similar_title_links",
    ],
)
def test_query_matches_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)
