import math

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.ml.stat import ChiSquareTest

from citeweave.functions.distributions import chi_square_survival
from citeweave.operators import diagnostics, selection
from citeweave.operators.features import FEATURE_SCHEMA, FEATURES
from citeweave.plans import analysis
from citeweave.sources.tables import create_local_df
from tests.support import run_reference_sql


@pytest.mark.parametrize("statistic", [0.001, 0.5, 2.9, 3.1, 10, 80, 5_000])
def test_chi_square_survival_matches_closed_forms(statistic):
    assert chi_square_survival(statistic, 1) == pytest.approx(
        math.erfc(math.sqrt(statistic / 2))
    )
    assert chi_square_survival(statistic, 2) == pytest.approx(math.exp(-statistic / 2))


@pytest.mark.parametrize("deviations", [-3, 0, 0.01, 3])
def test_chi_square_survival_matches_normal_approximation_for_large_dof(deviations):
    dof = 10**8
    p_value = chi_square_survival(dof + deviations * math.sqrt(2 * dof), dof)
    assert p_value == pytest.approx(math.erfc(deviations / math.sqrt(2)) / 2, abs=1e-4)


def test_feature_ranking_matches_mllib(spark, small_dir):
    df = spark.createDataFrame(run_reference_sql(small_dir, "link_features").dropna())
    vectors = selection.assemble(df)
    mllib_results = sorted(
        ChiSquareTest.test(vectors, "features", "label", flatten=True).collect()
    )
    for actual, expected in zip(
        sorted(selection.rank_features(df)), mllib_results, strict=True
    ):
        assert actual.dof == expected.degreesOfFreedom
        assert actual.statistic == pytest.approx(expected.statistic)
        assert actual.p_value == pytest.approx(expected.pValue, abs=1e-8)


def test_null_features_fail_assembly_unless_allowed(spark):
    df = create_local_df(spark, [(1,) * 10, (None,) * 10], FEATURE_SCHEMA)
    assert len(selection.assemble(df, "skip").collect()) == 1
    assert len(selection.assemble(df, "keep").collect()) == 2
    with pytest.raises(Py4JJavaError, match="Encountered null"):
        selection.assemble(df).collect()


def test_ranks_constant_and_high_cardinality_features(spark):
    df = spark.range(30_000).selectExpr("int(id % 2) AS label", "7 AS constant", "id")
    best, worst = selection.rank_features(df, ["constant", "id"])
    assert (best.feature, best.dof, best.statistic) == (
        "id",
        29_999,
        pytest.approx(30_000),
    )
    assert worst == (0, "constant", 0.0, 0, 1.0)


def test_constant_double_column_has_null_correlation(spark):
    df = spark.range(101, numPartitions=7).selectExpr(
        "0.1D AS a", "id AS b", "-3 * id AS c"
    )
    actual = [row.correlation for row in diagnostics.correlations(df, "abc").collect()]
    assert actual == [None, None, pytest.approx(-1)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_sketches_are_close_to_exact_values(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = run_reference_sql(folder, "link_features")
    profile = analysis.approx_feature_profile(spark, folder).collect()
    assert sorted(row[:2] for row in profile) == list(enumerate(FEATURES))
    for row in profile:
        values = exact[row.feature].dropna()
        assert row.value_count == len(values)
        assert row.distinct_values == pytest.approx(values.nunique(), rel=0.1, abs=2)
        for name, quantile in diagnostics.QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1
