"""Schemas and readers for the tables of a citation dataset."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PAPERS_SCHEMA = "id bigint, pub_year int, title string, authors string, journal string, abstract string"
LABELED_PAIRS_SCHEMA = "src bigint, dst bigint, label int"
CANDIDATE_PAIRS_SCHEMA = "src bigint, dst bigint"
PAIR_REPORTS_SCHEMA = f"report_id bigint, observed_at timestamp, received_at timestamp, {LABELED_PAIRS_SCHEMA}"
PAPER_REVISIONS_SCHEMA = (
    f"revision_id bigint, revised_at timestamp, withdrawn boolean, {PAPERS_SCHEMA}"
)
LINES_SCHEMA = "line_id bigint, line string"


@dataclass(frozen=True)
class Tables:
    """A dataset directory with one Parquet file or directory, ``<name>.parquet``, per table."""

    spark: SparkSession
    folder: str

    @cached_property
    def papers(self) -> DataFrame:
        """Paper metadata. Ids may be null or duplicated."""
        return self.read("papers", PAPERS_SCHEMA)

    @cached_property
    def labeled_pairs(self) -> DataFrame:
        """Ordered pairs with a ground-truth label: 1 if ``src`` cites ``dst``."""
        return self.read("labeled_pairs", LABELED_PAIRS_SCHEMA)

    @cached_property
    def candidate_pairs(self) -> DataFrame:
        """Ordered pairs to predict."""
        return self.read("candidate_pairs", CANDIDATE_PAIRS_SCHEMA)

    @cached_property
    def pair_reports(self) -> DataFrame:
        """The feed of newly observed pairs, delivered at least once."""
        return self.read("pair_reports", PAIR_REPORTS_SCHEMA)

    @cached_property
    def paper_revisions(self) -> DataFrame:
        """The feed of new, corrected and withdrawn papers, delivered at least once."""
        return self.read("paper_revisions", PAPER_REVISIONS_SCHEMA)

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table with an explicit schema, avoiding schema inference from the file footers."""
        return self.spark.read.schema(schema).parquet(self.path(name))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and scans need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
