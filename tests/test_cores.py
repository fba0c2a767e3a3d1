import pytest

from citeweave.graph import cores
from citeweave.graph.structure import Graph
from citeweave.sources.tables import CANDIDATE_PAIRS_SCHEMA, create_local_df


def make_triangle_strip_and_clique(spark, length):
    """Build a triangle strip, which k-core peeling removes from its ends, and a disjoint 5-clique."""
    strip = [(a, b) for a in range(length) for b in (a + 1, a + 2) if b < length]
    clique = [(-a, -b) for a in range(1, 6) for b in range(1, a)]
    return Graph.of_pairs(
        create_local_df(spark, strip + clique, CANDIDATE_PAIRS_SCHEMA)
    )


def assert_core_numbers(result_df, length):
    expected = {paper_id: 4 if paper_id < 0 else 2 for paper_id in range(-5, length)}
    assert {row.id: row.core_number for row in result_df.collect()} == expected


def test_long_peeling_cascade_converges_in_few_passes(spark, monkeypatch):
    calls, original_h_indices = [], cores._h_indices

    def spy_h_indices(graph, bounds):
        calls.append(1)
        assert len(calls) <= 12
        return original_h_indices(graph, bounds)

    monkeypatch.setattr(cores, "_h_indices", spy_h_indices)
    assert_core_numbers(
        cores.core_numbers(make_triangle_strip_and_clique(spark, 2_000)), 2_000
    )


def test_core_numbers_are_independent_of_block_size(spark):
    graph = make_triangle_strip_and_clique(spark, 44)
    assert_core_numbers(cores.core_numbers(graph, block_rows=4), 44)
    with pytest.raises(ValueError, match="block"):
        cores.core_numbers(graph, block_rows=0)
