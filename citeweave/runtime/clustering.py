"""Tables clustered by id, so that point lookups read only a few Parquet pages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import new_scratch_path

PAGE_ROWS = 64
MAX_LISTED_IDS = 512

# Longer IN lists are pushed down to Parquet only as a min/max range filter.
IDS_PER_LIST = 10


def create_clustered_writer(rows: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer for small pages sorted by ``column``. ``rows`` should be cheap to scan twice."""
    partitioned_df = rows.repartitionByRange(column, F.xxhash64(*rows.columns))
    return partitioned_df.sortWithinPartitions(column).write.options(
        **{
            "parquet.page.row.count.limit": PAGE_ROWS,
            "parquet.page.size.row.check.min": PAGE_ROWS,
        }
    )


def materialize_clustered(rows: DataFrame, column: str) -> DataFrame:
    """Write ``rows`` to a scratch table clustered by ``column`` and read it back."""
    path = new_scratch_path(rows.sparkSession)
    create_clustered_writer(rows, column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class IdFilter:
    """Filter on distinct ``ids``. Up to ``MAX_LISTED_IDS`` go in ``listed`` for predicate pushdown.

    Larger id sets use a semi join against one full scan, amortising its cost across the ids.
    """

    ids: DataFrame
    listed: list[int] | None

    @classmethod
    def of(cls, ids: DataFrame) -> IdFilter:
        """Create a filter from a single-column DataFrame of distinct, non-null ids."""
        collected_ids = sorted(row[0] for row in ids.take(MAX_LISTED_IDS + 1))
        return cls(ids, collected_ids if len(collected_ids) <= MAX_LISTED_IDS else None)

    def pushed(self, column: str) -> Column:
        """Return a pushdown predicate for the ids, or ``true`` if there are too many to list."""
        if self.listed is None:
            return F.lit(True)
        offsets = range(0, len(self.listed), IDS_PER_LIST)
        in_lists = (
            ", ".join(f"{i}L" for i in self.listed[offset : offset + IDS_PER_LIST])
            for offset in offsets
        )
        return F.expr(
            " OR ".join(f"{column} IN ({values})" for values in in_lists) or "false"
        )

    def rows_of(self, df: DataFrame, column: str, hot_keys: HotKeys) -> DataFrame:
        """Return the rows of ``df`` whose ``column`` matches one of the ids."""
        if self.listed is None:
            return hot_keys.lookup(df, self.ids.toDF(column), column, "left_semi")
        return df.filter(self.pushed(column))
