"""Topic modelling of abstracts with probabilistic latent semantic analysis (Hofmann, 1999)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions import text
from citeweave.models.classifiers import SEED
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    join_on_both_endpoints,
    distinct_pairs,
)
from citeweave.runtime.sizes import repartition_if_small
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize

MIXTURE_STEPS = 12
ABSTRACTS_PER_STEP = 128
TERM_SMOOTHING = 0.01

BatchIterator = Iterator[pa.RecordBatch]


def topic_mixtures(
    papers: DataFrame, topics: int = 20, buckets: int = 2**17, passes: int = 12
) -> DataFrame:
    """Return each paper's topic distribution as ``id, mixture``; all zeros if it has no terms.

    Each pass scans every term of every abstract. Terms are hashed into ``buckets``, so the model
    that is collected and broadcast has ``topics * buckets`` parameters regardless of corpus or
    vocabulary size. An id with several distinct abstracts gets the mean of their mixtures.
    """
    if min(topics, buckets, passes) < 1:
        raise ValueError("topics, buckets and passes must be at least 1")
    abstracts = papers.select("id", "abstract").filter("id IS NOT NULL").distinct()
    hashed_terms = F.transform(
        text.terms("abstract"), lambda term: F.pmod(F.hash(term), buckets)
    )
    documents = materialize(
        repartition_if_small(abstracts).select("id", hashed_terms.alias("terms"))
    )
    sc = papers.sparkSession.sparkContext

    def run_inference(
        term_topic_counts: np.ndarray, group_by: str, agg_func: str
    ) -> DataFrame:
        model = sc.broadcast(
            (term_topic_counts / term_topic_counts.sum(axis=0)).astype(np.float32)
        )
        weights = documents.mapInArrow(
            _make_inference_task(model, group_by), "key bigint, weights array<float>"
        )
        agg_sql = ", ".join(f"{agg_func}(weights[{topic}])" for topic in range(topics))
        return weights.groupBy("key").agg(F.expr(f"array({agg_sql})"))

    term_topic_counts = np.random.default_rng(SEED).uniform(1, 2, (buckets, topics))
    for _ in range(passes):
        terms, expected_counts = (
            run_inference(term_topic_counts, "term", "sum").toArrow().columns
        )
        term_topic_counts = np.full((buckets, topics), TERM_SMOOTHING)
        term_topic_counts[terms.to_numpy()] += (
            expected_counts.combine_chunks().flatten().to_numpy().reshape(-1, topics)
        )
    return run_inference(term_topic_counts, "paper", "avg").toDF("id", "mixture")


def _make_inference_task(
    model: Broadcast, group_by: str
) -> Callable[[BatchIterator], BatchIterator]:
    """Build a partition function yielding mixtures per ``paper`` or expected counts per ``term``."""

    def infer_mixtures(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the abstracts' mixtures, their terms and each term's topic responsibilities."""
        terms = batch["terms"].flatten().to_numpy()
        lengths = batch["terms"].value_lengths().to_numpy()
        offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
        term_probs = model.value[terms]
        mixtures = np.outer(lengths > 0, np.ones(term_probs.shape[1], np.float32))
        for _ in range(MIXTURE_STEPS):
            responsibilities = term_probs * np.repeat(mixtures, lengths, axis=0)
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            mixtures[lengths > 0] = (
                np.add.reduceat(responsibilities, offsets) / lengths[lengths > 0, None]
            )
        return mixtures, terms, responsibilities

    def to_record_batch(keys: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(weights) + 1, dtype=np.int32) * weights.shape[1]
        weight_lists = pa.ListArray.from_arrays(
            offsets, weights.astype(np.float32).ravel()
        )
        return pa.record_batch({"key": keys, "weights": weight_lists})

    def process_partition(batches: BatchIterator) -> BatchIterator:
        term_topic_counts = np.zeros(model.value.shape)
        for batch in batches:
            for start in range(0, len(batch), ABSTRACTS_PER_STEP):
                chunk = batch[start : start + ABSTRACTS_PER_STEP]
                mixtures, terms, responsibilities = infer_mixtures(chunk)
                if group_by == "paper":
                    yield to_record_batch(chunk["id"].to_numpy(), mixtures)
                else:
                    np.add.at(term_topic_counts, terms, responsibilities)
        observed_terms = np.flatnonzero(term_topic_counts.any(axis=1))
        yield to_record_batch(observed_terms, term_topic_counts[observed_terms])

    return process_partition


def topic_similarity(pairs: DataFrame, mixtures: DataFrame) -> DataFrame:
    """Return both dominant topics and the cosine similarity per distinct pair of known papers."""
    paper_topics = materialize(
        mixtures.selectExpr(
            "*",
            "sqrt(aggregate(mixture, 0D, (sum, share) -> sum + share * share)) AS norm",
            "int(array_position(mixture, nullif(array_max(mixture), 0))) - 1 AS topic",
        )
    )
    dot_product = "aggregate(zip_with(mixture_from, mixture_to, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    hot_keys = HotKeys.find(pairs, *ENDPOINT_COLUMNS)
    return join_on_both_endpoints(
        repartition_if_small(distinct_pairs(pairs)), paper_topics, hot_keys
    ).selectExpr(
        *ENDPOINT_COLUMNS,
        "topic_from",
        "topic_to",
        f"least(coalesce(try_divide({dot_product}, norm_from * norm_to), 0), 1) AS topic_similarity",
    )
