"""Preprocess the paper catalogue: impute missing values, tokenise and limit for trial runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions import text
from citeweave.runtime.sizes import repartition_if_small

TEXT_FIELDS = ("title", "authors", "journal", "abstract")
OPTIONAL_FIELDS = ("authors", "journal", "abstract")


def fill_null_text(
    papers: DataFrame, fields: Sequence[str] = OPTIONAL_FIELDS, value: str = ""
) -> DataFrame:
    """Replace null text with a fixed value."""
    return papers.fillna(value, subset=list(fields))


def impute_from_title(
    papers: DataFrame, fields: Sequence[str] = OPTIONAL_FIELDS
) -> DataFrame:
    """Fill null or empty fields with the paper's title. Whitespace does not count as empty."""
    return papers.withColumns(
        {field: F.coalesce(F.nullif(field, F.lit("")), "title") for field in fields}
    )


def replace_journal_with_abstract(papers: DataFrame) -> DataFrame:
    """Apply the legacy journal rule, which keeps older feature tables comparable.

    A non-empty journal is replaced with the imputed abstract, and a null or empty one with the title.
    """
    journal = F.when(F.col("journal") != "", F.col("abstract")).otherwise(
        F.col("title")
    )
    return impute_from_title(papers, ["abstract"]).withColumn("journal", journal)


def filter_complete_papers(papers: DataFrame) -> DataFrame:
    """Keep papers with a publication year and a non-empty title.

    A pair has no null features if and only if both endpoints pass this filter.
    """
    return papers.filter("pub_year IS NOT NULL AND title <> ''")


def limit_papers(papers: DataFrame, limit: int) -> DataFrame:
    """Return all rows for the ``limit`` smallest distinct ids."""
    if limit < 1:
        raise ValueError(f"the paper limit must be at least 1, got {limit}")
    selected_ids = papers.select("id").dropna().distinct().orderBy("id").limit(limit)
    return papers.join(selected_ids, "id", "left_semi")


def field_tokens(field: str) -> Column:
    """Return the raw tokens of a text field."""
    return text.author_tokens(field) if field == "authors" else text.word_tokens(field)


def tokenize_papers(papers: DataFrame) -> DataFrame:
    """Return one row per paper and field with its tokens, non-stop-word tokens and their bigrams."""
    field_structs = [
        F.struct(F.lit(field).alias("field"), field_tokens(field).alias("words"))
        for field in TEXT_FIELDS
    ]
    return (
        impute_from_title(repartition_if_small(papers))
        .select("id", F.inline(F.array(*field_structs)))
        .withColumn("kept_words", text.without_stop_words("words"))
        .withColumn("bigrams", text.ngrams("kept_words"))
    )
