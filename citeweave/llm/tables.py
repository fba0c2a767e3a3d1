"""Corpus table schemas and readers, and join helpers that avoid shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.runtime.sizes import estimate_size_bytes
from citeweave.runtime.skew import salted_lookup_join
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import Tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<double>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "chat_events": (
        "conv_id bigint, seq bigint, turn bigint, event string, role string, text string"
    ),
}

BROADCAST_ROWS_KEY = "spark.citeweave.broadcastRows"
MAX_BROADCAST_FILE_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return Tables(spark, data_dir).read(name, SCHEMAS[name])


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias(column)


def lookup(
    df: DataFrame, lookup_table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table, broadcasting it if small and salting hot keys otherwise."""
    max_rows = int(df.sparkSession.conf.get(BROADCAST_ROWS_KEY, "1000000"))
    if (
        estimate_size_bytes(lookup_table) <= MAX_BROADCAST_FILE_BYTES
        and lookup_table.count() <= max_rows
    ):
        return df.join(F.broadcast(lookup_table), list(on), how)
    return salted_lookup_join(df, lookup_table, on, how)


def exclude_doc_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is null or not in ``ids``."""
    excluded_ids = materialize(ids.select("doc_id"))
    return lookup(documents, excluded_ids, ["doc_id"], "left_anti").to(documents.schema)
