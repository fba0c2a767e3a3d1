"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves the input columns, regardless of their names. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.decontamination import SpacedSeedMatcher
from citeweave.llm.pii import PiiModel
from citeweave.llm.queries import pack_documents, read_training_labels
from citeweave.llm.simhash import SimHash
from citeweave.llm.tables import read_table
from citeweave.llm.toxicity import ToxicityModel
from citeweave.runtime.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.3 or higher. Each row is scored on its text only."""
    model = ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    return model.remove_toxic(docs, threshold=0.3)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID in each near-duplicate group.

    Null and blank texts form a single group. Rows with a null ID are retained.
    """
    return SimHash(shingle_words=3, max_distance=3).deduplicate(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs whose text contains a benchmark passage. Null IDs are retained."""
    return SpacedSeedMatcher().remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags in every row and recompute ``n_chars``.

    Rows with null text are left unchanged.
    """
    redacted_df = PiiModel.fit(docs).redact(docs)
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences. Null or empty text becomes a single EOS token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared cluster storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
