"""Output writers. They never overwrite data: writing to an existing path raises an error."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from citeweave.sources.tables import create_local_df

log = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and return the stored table."""
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    log.info("wrote table %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(summary_df: DataFrame, path: str) -> None:
    """Log a summary with one row per input, feature or model, and write it as one JSON file."""
    rows = summary_df.collect()
    for row in rows:
        log.info("%s: %s", path.rpartition("/")[2], row.asDict())
    report_df = create_local_df(
        summary_df.sparkSession, rows, summary_df.schema.toDDL()
    )
    report_df.coalesce(1).write.json(path, ignoreNullFields=False)


def write_lines(lines_df: DataFrame, path: str) -> str:
    """Write the ``line`` column as text files and return the output directory."""
    lines_df.select("line").write.text(path)
    return path
