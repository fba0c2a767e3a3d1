"""Ingestion of the raw text files into typed tables."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators.audit import row_counts
from citeweave.runtime import files
from citeweave.runtime.concurrency import run_concurrently
from citeweave.sources import text_files
from citeweave.sources.sinks import write_report, write_table
from citeweave.sources.tables import Tables
from citeweave.sources.text_files import LineFormat, ParsedFile


class InputTables(NamedTuple):
    """Tables ingested from the three raw files. ``edges`` is the labelled file, parsed leniently."""

    papers: DataFrame
    labeled_pairs: DataFrame
    candidate_pairs: DataFrame
    edges: DataFrame

    def report_rows(self, output: str) -> None:
        """Write the row counts of the three input files to the ``input_rows`` report."""
        source_tables = {
            name: table for name, table in self._asdict().items() if name != "edges"
        }
        write_report(row_counts(source_tables), f"{output}/input_rows")


def ingest_files(
    spark: SparkSession,
    papers_path: str,
    labeled_path: str,
    candidates_path: str,
    output: str,
    line_separator: str | None = None,
) -> InputTables:
    """Ingest the raw files into ``output``, making it a data directory for all table queries.

    ``output`` must be new or empty.
    """
    for path in (papers_path, labeled_path, candidates_path):
        if not path or not files.exists(spark, path):
            raise FileNotFoundError(f"input not found: {path!r}")
    if not output:
        raise ValueError("an output folder is required")
    if files.exists(spark, f"{output}/*"):
        raise FileExistsError(f"the output folder is not empty: {output}")

    def load_file(path: str, *formats: LineFormat) -> list[DataFrame]:
        parsed_with_formats = zip(
            text_files.parse_file_in_formats(spark, path, formats, line_separator),
            formats,
        )
        write_tasks = [
            partial(load_parsed, parsed, output, line_format.name)
            for parsed, line_format in parsed_with_formats
        ]
        return run_concurrently(spark, write_tasks)

    parsed_papers = text_files.read_papers(spark, papers_path, line_separator)
    papers, (labeled_pairs, edges), (candidate_pairs,) = run_concurrently(
        spark,
        [
            lambda: write_table(parsed_papers, Tables(spark, output).path("papers")),
            lambda: load_file(
                labeled_path,
                text_files.LABELED_PAIR_FORMAT,
                text_files.EDGE_LIST_FORMAT,
            ),
            lambda: load_file(candidates_path, text_files.CANDIDATE_PAIR_FORMAT),
        ],
    )
    return InputTables(papers, labeled_pairs, candidate_pairs, edges)


def load_parsed(
    parsed: ParsedFile, output: str, name: str, strict: bool = False
) -> DataFrame:
    """Write a file's valid rows to the table ``name`` and malformed lines to ``quarantine/name``.

    With ``strict``, a malformed line raises ``MalformedLineError`` before anything is written.
    """
    if strict:
        parsed.require_well_formed()
    spark = parsed.rows.sparkSession
    valid_df, _ = run_concurrently(
        spark,
        [
            lambda: write_table(parsed.rows, Tables(spark, output).path(name)),
            lambda: write_table(parsed.malformed, f"{output}/quarantine/{name}"),
        ],
    )
    return valid_df
