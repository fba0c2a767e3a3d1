"""Queries that run each corpus operator with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import chat, url_filter
from citeweave.llm.decontamination import SpacedSeedMatcher
from citeweave.llm.embedding_dedup import EmbeddingDeduplicator
from citeweave.llm.packing import SequencePacker
from citeweave.llm.pii import PiiModel
from citeweave.llm.pii_kinds import RULE_BASED_ENTITY_TYPES
from citeweave.llm.quality import QualityModel
from citeweave.llm.simhash import SimHash
from citeweave.llm.tables import read_table
from citeweave.llm.token_shards import TokenStore
from citeweave.llm.tokens import TextEncoder, resolve_vocabulary_path
from citeweave.llm.toxicity import ToxicityModel
from citeweave.runtime.workspace import resolve_output_dir

VOCABULARY_FILE = "word_bpe_49k.json"

SITE_RULES_SQL = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block') AS sites (host, path, verdict)
"""


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return EmbeddingDeduplicator(threshold=0.93).groups(
        read_table(spark, sf_dir, "embeddings")
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose 3-word-shingle SimHash fingerprints are within Hamming distance 3."""
    groups = SimHash(shingle_words=3, max_distance=3).groups(
        read_table(spark, sf_dir, "documents")
    )
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id", "kept")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on heuristic labels."""
    documents = read_table(spark, sf_dir, "documents")
    return QualityModel.fit(documents).classify(documents)


def token_shards(
    spark: SparkSession,
    sf_dir: str,
    *,
    vocabulary: str = VOCABULARY_FILE,
    output: str | None = None,
) -> DataFrame:
    """Write documents to compressed token shards and read back each one's offset and checksum."""
    encoder = TextEncoder(resolve_vocabulary_path(vocabulary), end_id=2, by_word=True)
    documents = read_table(spark, sf_dir, "documents")
    stored_documents = TokenStore.write(
        documents, resolve_output_dir(spark, output), encoder
    ).documents()
    return stored_documents.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page using the site rules, falling back to mined rules.

    Rules are mined only from URLs that match a site rule. They generalize the site rules to URLs
    that resemble the blocked ones, such as a site's mirror on another domain.
    """
    pages = read_table(spark, sf_dir, "pages")
    site_rules = spark.sql(SITE_RULES_SQL)
    mined_rules = url_filter.RuleMiner().mine(
        url_filter.classify_urls(pages, site_rules).filter("rule IS NOT NULL")
    )
    return url_filter.classify_urls(pages, site_rules, mined_rules).drop("url")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII spans in every document, with counts and a digest for rule-based entity types."""

    def filter_spans(*entity_types: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*entity_types))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    documents = read_table(spark, sf_dir, "documents")
    rule_based_types = [entity_type.name for entity_type in RULE_BASED_ENTITY_TYPES]
    return (
        PiiModel.fit(documents)
        .detect(documents)
        .select(
            "doc_id",
            *(
                F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
                for name in rule_based_types
            ),
            F.sha2(serialize_spans(filter_spans(*rule_based_types)), 256).alias(
                "base_sha256"
            ),
            serialize_spans(F.col("spans")).alias("spans"),
        )
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains an exact or approximate benchmark passage."""
    documents, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return SpacedSeedMatcher().report(documents, benchmark)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its toxic sentences."""
    documents = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(documents, read_training_labels(spark, sf_dir))
    span_strings = F.transform(
        "sentences", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return model.classify(documents, threshold=0.3).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.array_join(span_strings, ",").alias("offending_sentences"),
    )


def rendered_chats(
    spark: SparkSession, sf_dir: str, *, page_turns: int = 1024
) -> DataFrame:
    """Rebuild conversations from ``chat_events`` and render them with their loss spans.

    Each row covers one page of ``page_turns`` turn numbers, so a long conversation cannot overload
    a task. Events with a null turn number go on page 0.
    """
    if page_turns < 1:
        raise ValueError("a page must hold at least one turn")
    messages = chat.replay_events(read_table(spark, sf_dir, "chat_events"))
    return chat.render_conversations(
        messages, page=F.expr(f"coalesce(turn div {page_turns}, 0)")
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, *, vocabulary: str = VOCABULARY_FILE
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment with its checksum."""
    return pack_documents(read_table(spark, sf_dir, "documents"), vocabulary).drop(
        "ids"
    )


def pack_documents(
    documents: DataFrame, vocabulary: str = VOCABULARY_FILE
) -> DataFrame:
    """Pack ``documents`` into 2048-token sequences and return segments with ids and checksums."""
    encoder = TextEncoder(resolve_vocabulary_path(vocabulary), end_id=1, by_word=True)
    segments = SequencePacker(capacity=2048).pack(documents, encoder)
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split reserved for evaluation."""
    return F.expr("crc32(string(doc_id)) % 4 = 2")


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, sf_dir, "labels").filter(~is_held_out())
