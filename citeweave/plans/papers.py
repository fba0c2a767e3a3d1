"""Queries that clean and tokenise the papers table, end to end or one step at a time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from citeweave.functions import text
from citeweave.operators import cleaning
from citeweave.sources.tables import Tables


def clean_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each paper's missing authors, journal and abstract from its title."""
    return cleaning.impute_from_title(Tables(spark, data_dir).papers)


def fill_null_text(spark: SparkSession, data_dir: str, *, value: str = "") -> DataFrame:
    """Replace null authors, journals and abstracts with ``value``."""
    return cleaning.fill_null_text(Tables(spark, data_dir).papers, value=value)


def impute_from_title(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = ("authors", "abstract"),
) -> DataFrame:
    """Impute missing values from the title, for the given fields only."""
    return cleaning.impute_from_title(Tables(spark, data_dir).papers, fields)


def impute_journal(
    spark: SparkSession, data_dir: str, *, legacy: bool = False
) -> DataFrame:
    """Impute missing journals from the title; ``legacy`` overwrites the rest with the abstract."""
    papers_df = Tables(spark, data_dir).papers
    if legacy:
        return cleaning.replace_journal_with_abstract(papers_df)
    return cleaning.impute_from_title(papers_df, ["journal"])


def limit_nodes(
    spark: SparkSession, data_dir: str, *, paper_limit: int = 500
) -> DataFrame:
    """Return the papers with the smallest ids, the same subset that a trial run uses."""
    return cleaning.limit_papers(Tables(spark, data_dir).papers, paper_limit)


def paper_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each text field into tokens, tokens without stop words, and bigrams."""
    return cleaning.tokenize_papers(Tables(spark, data_dir).papers)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each title, journal and abstract on whitespace."""
    return _transform_text_fields(spark, data_dir, "words", lambda tokens: tokens).drop(
        "authors_words"
    )


def tokenize_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each author list on commas."""
    author_names = text.author_tokens("authors").alias("authors_words")
    return clean_papers(spark, data_dir).select("id", author_names)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's tokens with stop words removed, one column per field."""
    return _transform_text_fields(spark, data_dir, "words", text.without_stop_words)


def word_ngrams(spark: SparkSession, data_dir: str, *, n: int = 2) -> DataFrame:
    """Return each paper's word n-grams after stop word removal, one column per field."""
    return _transform_text_fields(
        spark,
        data_dir,
        "ngrams",
        lambda tokens: text.ngrams(text.without_stop_words(tokens), n),
    )


def _transform_text_fields(
    spark: SparkSession, data_dir: str, suffix: str, step: Callable[[Column], Column]
) -> DataFrame:
    columns = [
        step(cleaning.field_tokens(field)).alias(f"{field}_{suffix}")
        for field in cleaning.TEXT_FIELDS
    ]
    return clean_papers(spark, data_dir).select("id", *columns)
