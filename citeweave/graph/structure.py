"""Simple graphs built from pair tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.splitting import Split
from citeweave.graph.multigraph import symmetrize_edges
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_both_endpoints,
    distinct_pairs,
)
from citeweave.operators.sets import PackedSets
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize


def citation_links(pairs: DataFrame) -> DataFrame:
    """Return the distinct directed links: pairs with label 1, excluding self-loops."""
    return distinct_pairs(pairs.filter("label = 1 AND src <> dst"))


def undirected_edges(pairs: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with ``src < dst``, excluding self-loops."""
    ordered_endpoints = ["least(src, dst) AS src", "greatest(src, dst) AS dst"]
    return pairs.filter("src <> dst").selectExpr(*ordered_endpoints).distinct()


def with_membership_flag(
    pairs: DataFrame, reference_pairs: DataFrame, flag_column: str
) -> DataFrame:
    """Flag whether each ordered pair appears in ``reference_pairs``, which must be distinct."""
    flagged = reference_pairs.toDF(*ENDPOINT_COLUMNS).withColumn(
        flag_column, F.lit(True)
    )
    return pairs.join(flagged, list(ENDPOINT_COLUMNS), "left").fillna(
        False, [flag_column]
    )


@dataclass(frozen=True)
class Graph:
    """An undirected graph without duplicate edges or self-loops.

    ``edges`` is a materialized table with ``src < dst``. Derived tables are materialized on first
    use.
    """

    edges: DataFrame

    @classmethod
    def of_pairs(cls, pairs: DataFrame) -> Graph:
        """Build a graph from all pairs, regardless of label."""
        return cls(materialize(undirected_edges(pairs)))

    @classmethod
    def of_links(cls, pairs: DataFrame) -> Graph:
        """Build a graph from the pairs with label 1."""
        return cls.of_pairs(pairs.filter("label = 1"))

    @classmethod
    def of_training_links(cls, pairs: DataFrame, split: Split) -> Graph:
        """Build a graph from the links in the training set of ``split``."""
        return cls.of_pairs(pairs.filter("label = 1").filter(split.is_training))

    @cached_property
    def arcs(self) -> DataFrame:
        """``id, neighbour``: every edge in both directions."""
        return symmetrize_edges(self.edges)

    @cached_property
    def degrees(self) -> DataFrame:
        """``id, degree`` for every vertex."""
        return materialize(self.arcs.groupBy("id").agg(F.count("*").alias("degree")))

    @cached_property
    def hubs(self) -> HotKeys:
        """The vertices with too many edges for one task."""
        return HotKeys.from_counts(self.degrees, of=self.edges)

    @cached_property
    def neighbours(self) -> PackedSets:
        """Every vertex's set of neighbours."""
        return PackedSets.pack(self.arcs.toDF("id", "member"), self.degrees)

    def from_neighbours(self, vertex_values: DataFrame) -> DataFrame:
        """Return ``neighbour, id`` and the neighbour's ``vertex_values`` for every arc."""
        return self.hubs.lookup(
            self.arcs, vertex_values.withColumnRenamed("id", "neighbour"), "neighbour"
        )

    def with_degrees(self, pairs: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Add ``degree_from`` and ``degree_to``, which are 0 for ids not in the graph."""
        return join_on_both_endpoints(pairs, self.degrees, hot_keys, "left").fillna(
            0, ["degree_from", "degree_to"]
        )

    def with_linked(self, pairs: DataFrame) -> DataFrame:
        """Add ``linked``: whether the endpoints are adjacent."""
        joined = self._join_edges(pairs, "left")
        return joined.selectExpr(*pairs.columns, "low IS NOT NULL AS linked")

    def unlinked(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose endpoints are not adjacent."""
        return self._join_edges(pairs, "left_anti")

    def _join_edges(self, pairs: DataFrame, how: str) -> DataFrame:
        join_condition = F.expr("least(src, dst) = low AND greatest(src, dst) = high")
        return pairs.join(self.edges.toDF("low", "high"), join_condition, how)
