"""Readers for the raw input files: the paper CSV, the two pair files and the edge list."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.text import WHITESPACE_PATTERN
from citeweave.runtime.workspace import materialize
from citeweave.sources.tables import PAPERS_SCHEMA

log = logging.getLogger(__name__)

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
PAIR_FIELDS = {"src": "bigint", "dst": "bigint"}

# An unquoted abstract is split into a field at every comma, which must not fail the load.
MAX_CSV_FIELDS = 500_000


class MalformedLineError(ValueError):
    """Raised when a line cannot be parsed in strict mode."""


@dataclass(frozen=True)
class LineFormat:
    """Format of lines that start with integer ``fields``.

    Any other line is malformed unless it matches the SQL predicate ``skipped``.
    """

    name: str
    expected: str
    fields: Mapping[str, str]
    separator: str = " "
    skipped: str = "false"

    @property
    def is_valid(self) -> str:
        """SQL predicate checking that this format's struct column has no null fields."""
        return " AND ".join(f"{self.name}.{field} IS NOT NULL" for field in self.fields)


LABELED_PAIR_FORMAT = LineFormat(
    "labeled_pairs",
    "the integers src, dst and label, separated by single spaces",
    {**PAIR_FIELDS, "label": "int"},
)
CANDIDATE_PAIR_FORMAT = LineFormat(
    "candidate_pairs",
    "the integers src and dst, separated by a single space",
    PAIR_FIELDS,
)
EDGE_LIST_FORMAT = LineFormat(
    "edges",
    "the integers src and dst, separated by white space",
    PAIR_FIELDS,
    separator=WHITESPACE_PATTERN,
    skipped="line = '' OR line LIKE '#%'",
)


@dataclass(frozen=True)
class ParsedFile:
    """The typed ``rows`` of a text file and the ``malformed`` lines that failed to parse."""

    path: str
    expected: str
    rows: DataFrame
    malformed: DataFrame

    def require_well_formed(self) -> None:
        """Raise ``MalformedLineError`` if any line is malformed."""
        first_malformed = self.malformed.first()
        if first_malformed is not None:
            raise MalformedLineError(
                f"malformed line in {self.path}: expected {self.expected}, found {first_malformed.line!r}"
            )

    def valid_rows(self, strict: bool = False) -> DataFrame:
        """Return ``rows``. Malformed lines raise an error if ``strict``, else log a warning."""
        try:
            self.require_well_formed()
        except MalformedLineError as error:
            if strict:
                raise
            log.warning("skipping every %s", error)
        return self.rows


def read_papers(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read the headerless paper CSV, keeping records and nulling missing or unparseable fields."""
    # Spark's CSV source would also skip tab-only lines, which are corrupt records, not blank lines.
    lines_df = _read_lines(spark, path, line_separator).filter("trim(line) <> ''")
    options = {"mode": "PERMISSIVE", "maxColumns": str(MAX_CSV_FIELDS)}
    return lines_df.select(
        F.inline(F.array(F.from_csv("line", PAPERS_SCHEMA, options)))
    )


def read_labeled_pairs(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> ParsedFile:
    """Read lines of ``src dst label``, separated by single spaces."""
    return _parse_file(spark, path, LABELED_PAIR_FORMAT, line_separator)


def read_candidate_pairs(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> ParsedFile:
    """Read lines of ``src dst``, separated by a single space."""
    return _parse_file(spark, path, CANDIDATE_PAIR_FORMAT, line_separator)


def read_edge_list(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> ParsedFile:
    """Read whitespace-delimited directed edges, skipping empty lines and ``#`` comments."""
    return _parse_file(spark, path, EDGE_LIST_FORMAT, line_separator)


def parse_file_in_formats(
    spark: SparkSession,
    path: str,
    formats: Sequence[LineFormat],
    line_separator: str | None = None,
) -> list[ParsedFile]:
    """Parse a file in all ``formats`` in a single pass, for callers that use every result.

    The parsed integers are materialized. Raw text is kept only for lines that fail in some format.
    """
    all_valid_expr = " AND ".join(fmt.is_valid for fmt in formats)
    parsed_df = _parse_lines(_read_lines(spark, path, line_separator), formats)
    materialized_df = materialize(
        parsed_df.withColumn("line", F.expr(f"if({all_valid_expr}, NULL, line)"))
    )
    return [_split_valid_and_malformed(materialized_df, path, fmt) for fmt in formats]


def _parse_file(
    spark: SparkSession, path: str, fmt: LineFormat, line_separator: str | None
) -> ParsedFile:
    return _split_valid_and_malformed(
        _parse_lines(_read_lines(spark, path, line_separator), [fmt]), path, fmt
    )


def _read_lines(
    spark: SparkSession, path: str, line_separator: str | None
) -> DataFrame:
    return spark.read.text(path, lineSep=line_separator).toDF("line")


def _parse_lines(lines_df: DataFrame, formats: Sequence[LineFormat]) -> DataFrame:
    """Add one struct column per format with each line's leading fields, ignoring extra fields."""
    for fmt in formats:
        tokens = F.split("line", fmt.separator, len(fmt.fields) + 1)
        field_cols = [
            _parse_integer(F.get("pieces", index), dtype).alias(name)
            for index, (name, dtype) in enumerate(fmt.fields.items())
        ]
        # The explode blocks predicate pushdown, so a line is split once, not once per predicate.
        lines_df = lines_df.withColumn("pieces", F.explode(F.array(tokens)))
        lines_df = lines_df.withColumn(fmt.name, F.struct(*field_cols)).drop("pieces")
    return lines_df


def _split_valid_and_malformed(
    parsed_df: DataFrame, path: str, fmt: LineFormat
) -> ParsedFile:
    valid_df = parsed_df.filter(fmt.is_valid).select(f"{fmt.name}.*")
    malformed_df = parsed_df.filter(f"NOT ({fmt.is_valid} OR {fmt.skipped})").select(
        "line"
    )
    return ParsedFile(path, fmt.expected, valid_df, malformed_df)


def _parse_integer(field: Column, dtype: str) -> Column:
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(dtype))
