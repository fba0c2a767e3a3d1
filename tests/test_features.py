import pytest

from citeweave.functions.splitting import Split
from citeweave.graph import multigraph, triangles
from citeweave.operators import cleaning, features, selection
from citeweave.sources.tables import (
    CANDIDATE_PAIRS_SCHEMA,
    LABELED_PAIRS_SCHEMA,
    PAPERS_SCHEMA,
    Tables,
    create_local_df,
)
from tests.support import rows_of

# Four synthetic papers and the hand-computed features of their pairs.
SAMPLE_PAPERS = [
    (1, 2000, "The graph of graph", "Ann,Bob", "Phys Rev", "graph graph walk"),
    (2, 2003, "graph graph cut", "Bob, Ann", "Phys Lett", "a graph Graph"),
    (3, 1998, "night", None, None, None),
    (4, 1998, "nacht", "Cy", None, "night walk"),
]
EXPECTED_FEATURES = [
    (1, 2, 1, 2, 1, 1, 1, 3, 0.571429, 0.875, 0.545455, 0.705882, 1),
    (1, 3, 1, 0, 0, 0, 0, 2, 0.095238, 0.090909, 0.083333, 0.105263, 2),
    (2, 1, 1, 2, 1, 1, 1, 3, 0.571429, 0.875, 0.545455, 0.705882, 1),
    (2, 3, 0, 0, 0, 0, 0, 5, 0.176471, 0.083333, 0.166667, 0.125, 1),
    (2, 3, 0, 0, 0, 0, 0, 5, 0.176471, 0.083333, 0.166667, 0.125, 1),
    (3, 4, 0, 0, 0, 0, 1, 0, 0.428571, 0.0, 0.428571, 0.5, 1),
    (4, 4, 1, 1, 1, 1, 2, 0, 1.0, 1.0, 1.0, 1.0, 3),
]


@pytest.fixture(scope="module")
def papers(spark):
    return create_local_df(spark, SAMPLE_PAPERS, PAPERS_SCHEMA)


@pytest.fixture(scope="module")
def pairs(spark):
    return create_local_df(
        spark,
        [row[:3] for row in EXPECTED_FEATURES] + [(1, 9, 1)],
        LABELED_PAIRS_SCHEMA,
    )


def test_link_features_match_hand_computed_values(pairs, papers):
    rows = sorted(features.link_features(pairs, papers).collect())
    assert [
        tuple(round(value, 6) for value in row) for row in rows
    ] == EXPECTED_FEATURES


def test_selection_ranks_by_p_value_then_by_slot(pairs, papers):
    ranking = selection.rank_features(features.link_features(pairs, papers))
    assert [result.slot for result in ranking] == [1, 2, 5, 6, 7, 8, 0, 4, 9, 3]
    assert ranking[0][2:] == pytest.approx((3.9375, 1, 0.04722), abs=1e-5)


def test_legacy_features_fan_out_duplicate_pairs_and_use_abstract_jaccard_for_journal(
    pairs, papers
):
    rows = sorted(features.legacy_link_features(pairs, papers).collect())
    assert [row[:2] for row in rows].count((2, 3)) == 4
    assert rows[0].journal_jaccard == rows[0].abstract_jaccard


def test_neighbour_lists_and_triangle_counts_match_hand_computed_values(pairs):
    neighbours_by_id = {
        row.id: row.neighbours for row in multigraph.neighbour_lists(pairs).collect()
    }
    assert neighbours_by_id == {
        1: [2, 2, 3, 9],
        2: [1, 1, 3, 3],
        3: [1, 2, 2, 4],
        4: [3, 4, 4],
        9: [1],
    }
    assert dict(triangles.triangle_counts(pairs).collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 0,
        9: 0,
    }


def test_neighbour_counts_by_direction(pairs):
    def get_vertex_3_counts(direction):
        return set(
            rows_of(multigraph.neighbour_counts(pairs, direction).filter("id = 3"))
        )

    assert get_vertex_3_counts("out") == {(3, 4, 1)}
    assert get_vertex_3_counts("in") == {(3, 1, 1), (3, 2, 2)}
    with pytest.raises(ValueError, match="direction"):
        get_vertex_3_counts("sideways")


def test_time_dist_is_null_on_integer_overflow(spark):
    papers = create_local_df(
        spark, [(1, -(2**31), *"abcd"), (2, 2**31 - 1, *"abcd")], PAPERS_SCHEMA
    )
    pairs = create_local_df(spark, [(1, 2)], CANDIDATE_PAIRS_SCHEMA)
    assert features.with_paper_features(pairs, papers).first().time_dist is None


def test_impute_from_title_is_idempotent(spark, awkward_dir):
    cleaned_df = cleaning.impute_from_title(Tables(spark, awkward_dir).papers)
    assert rows_of(cleaning.impute_from_title(cleaned_df)) == rows_of(cleaned_df)


def test_split_depends_on_fraction_and_seed_but_not_partitioning(spark):
    pairs = spark.range(5_000).selectExpr("id AS src", "id * 7 AS dst")
    training_rows = rows_of(pairs.filter(Split(0.25, seed=1).is_training))
    assert training_rows.total() == pytest.approx(1_250, rel=0.1)
    assert (
        rows_of(pairs.repartition(7).filter(Split(0.25, seed=1).is_training))
        == training_rows
    )
    assert rows_of(pairs.filter(Split(0.25, seed=2).is_training)) != training_rows


@pytest.mark.parametrize("fraction", [0, 1, -0.2, 70, float("nan")])
def test_split_rejects_fractions_outside_the_unit_interval(fraction):
    with pytest.raises(ValueError, match="fraction"):
        Split(fraction)


def test_plan_avoids_python_udfs_and_uses_equi_joins(spark, small_dir, capsys):
    tables = Tables(spark, small_dir)
    features.labeled_examples(tables.labeled_pairs, tables.papers).explain("formatted")
    plan = capsys.readouterr().out
    for operator in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert operator not in plan
    assert "In(label, [0,1])" in plan
    assert "IsNotNull(pub_year)" in plan
