"""Toxicity classifier using multiple-instance learning: a document is toxic if any sentence is.

The features, called cues, are words and word prefixes with non-negative weights. A sentence whose
cue weights sum to h is toxic with probability ``1 - exp(-h)``. A document's score is the noisy-OR
of its sentences and a small leak term, which accounts for toxicity that no cue explains. Labels
are document-level, so expectation-maximization (EM) distributes the responsibility for each toxic
document across the cues in its sentences.
"""

from __future__ import annotations

import functools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from citeweave.llm.batches import (
    Batches,
    TokenizedTexts,
    to_binary_array,
    to_list_array,
    count_pairs,
    map_batches,
    apply_text_udf,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from citeweave.llm.tables import lookup, sanitize_text
from citeweave.runtime.workspace import materialize

# Prefix lengths, applied to a word plus a trailing space, so the longest cue is the whole word.
CUE_LENGTHS = (3, 4, 5, 6, 7, 64)

# Feature selection: a cue's minimum toxic document count and minimum toxic-to-clean frequency ratio.
MIN_TOXIC_DOCUMENTS, MIN_LIFT = 3, 4

# Sparsity prior: each cue gets a pseudocount of clean occurrences and a responsibility discount.
ASSUMED_CLEAN_USES, DISCOUNT = 1.0, 0.2
MIN_LEAK = 1e-6

# MinHash signature length and words per shingle for near-duplicate detection.
MIN_HASHES, SHINGLE_WORDS = 15, 3
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
NON_ASCII_PUNCTUATION = "¡¿«»‘’“”„–—…"
CUE_COUNTS_TYPE = "array<struct<cue: int, uses: int>>"
ASSESSMENT_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model with per-cue ``weights`` and a ``leak`` weight added to every document."""

    weights: dict[str, float]
    leak: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: int = 100_000,
        steps: int = 300,
    ) -> ToxicityModel:
        """Train on the texts of up to ``sample_size`` ids that have a ``doc_id, toxic`` label.

        Ids are sampled by hash, and their texts are fetched in one scan. Labels other than 0 and 1
        are ignored, and an id with both labels is treated as toxic. Within each class, exact
        duplicates are removed and near duplicates are downweighted to a total weight of about 1.
        If duplicate ids yield more than ``sample_size`` toxic texts, the weights are fitted on a
        hash-based sample of that size. With no toxic examples, the model flags nothing as toxic.
        """
        sampled_labels = materialize(
            labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.expr("max(toxic) = 1 AS toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(sample_size)
        )
        labeled_documents = documents.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        row_id = F.monotonically_increasing_id().alias("row")
        examples = _deduplicate_examples(
            materialize(labeled_documents.select(row_id, sanitize_text(), "toxic"))
        )
        clean_counts_by_cue = _find_candidate_cues(examples)
        cues = list(clean_counts_by_cue)
        cue_counts = apply_text_udf(
            functools.partial(_count_cues, cues=cues), CUE_COUNTS_TYPE
        )
        toxic_examples = examples.filter("toxic").select(
            "content", "share", cue_counts.alias("bag")
        )
        toxic_sample = (
            materialize(toxic_examples).orderBy("content").limit(sample_size).toArrow()
        )
        bags = toxic_sample["bag"].combine_chunks()
        sample_weights = toxic_sample["share"].to_numpy()
        total_clean_weight = (
            examples.filter("NOT toxic").agg(F.sum("share")).first()[0] or 0
        )
        weights, leak = _share_blame(
            bags,
            sample_weights,
            list(clean_counts_by_cue.values()),
            total_clean_weight,
            steps,
        )
        return cls(
            {cue: weight for cue, weight in zip(cues, weights.tolist()) if weight}, leak
        )

    def assess(self, sentence_threshold: float = 0.3) -> Column:
        """Return the ``score`` of ``text`` and its ``sentences`` scoring at least the threshold.

        Each sentence has a ``start`` and an exclusive ``end``, both in code points, and its own
        ``score``. Null or empty text is scored by the leak term alone.
        """
        return apply_text_udf(
            functools.partial(self._assess, threshold=sentence_threshold),
            ASSESSMENT_SCHEMA,
        )

    def classify(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return ``doc_id, score, predicted, sentences`` per row, even for null or duplicate ids."""
        scored_documents = documents.select(
            "doc_id", self.assess(threshold).alias("found")
        )
        return scored_documents.selectExpr(
            "doc_id",
            "found.score",
            f"int(found.score >= {threshold}D) AS predicted",
            "found.sentences",
        )

    def remove_toxic(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows that score below the threshold, with all columns preserved."""
        return documents.filter(self.assess(threshold).score < threshold)

    def _assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences, doc_indices = _split_sentences(texts)
        words = _tokenize_words(sentences)
        weights = np.array([*self.weights.values(), 0.0])
        word_weights = weights[
            _lookup_cue_indices(words.distinct, list(self.weights))
        ].sum(axis=1)
        hazards = words.totals(word_weights[words.index])
        sentence_scores = -np.expm1(-hazards)
        # Noisy-OR: one minus the probability that neither the leak nor any sentence is toxic.
        scores = -np.expm1(-self.leak - np.bincount(doc_indices, hazards, len(texts)))

        toxic_indices = np.flatnonzero(sentence_scores >= threshold)
        starts = lengths_to_offsets(pc.utf8_length(sentences).to_numpy())[toxic_indices]
        starts -= lengths_to_offsets(pc.utf8_length(texts).to_numpy())[
            doc_indices[toxic_indices]
        ]
        lengths = pc.utf8_length(
            pc.ascii_rtrim_whitespace(sentences.take(toxic_indices))
        ).to_numpy()
        spans = pa.StructArray.from_arrays(
            [starts, starts + lengths, sentence_scores[toxic_indices]],
            ["start", "end", "score"],
        )
        spans_per_doc = to_list_array(
            spans, np.bincount(doc_indices[toxic_indices], minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [scores, spans_per_doc], ["score", "sentences"]
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate by text and label, adding a ``content`` hash and a sample weight (``share``).

    ``examples`` must be materialized so that its ``row`` ids are stable. A text gets weight 1/n if
    most of its MinHash values each occur in n texts. Without this weighting, the words of one
    heavily duplicated text would make the words of all other texts look rare.
    """
    signature = apply_text_udf(_minhash_signatures, "array<bigint>").alias("sketch")
    signatures = materialize(
        examples.select("row", "toxic", F.xxhash64("text").alias("content"), signature)
        .groupBy("content", "toxic", "sketch")
        .agg(F.min("row").alias("row"))
    )
    minhashes = signatures.selectExpr(
        "row", "content", "toxic", "explode(sketch) AS min_hash"
    )
    collision_counts = materialize(
        minhashes.groupBy("toxic", "min_hash").count().filter("count > 1")
    )
    sample_weights = (
        lookup(minhashes, collision_counts, ["toxic", "min_hash"], "left")
        .groupBy("row", "content")
        .agg(F.expr("1 / median(coalesce(count, 1)) AS share"))
    )
    return lookup(examples, materialize(sample_weights), ["row"])


def _find_candidate_cues(examples: DataFrame) -> dict[str, float]:
    """Map each cue that is overrepresented in toxic texts to its weighted count in clean texts."""
    count_columns = ("toxic_documents", "toxic_uses", "clean_uses")
    sum_exprs = [F.sum(column).alias(column) for column in count_columns]
    schema = "word string, " + ", ".join(f"{column} double" for column in count_columns)
    word_counts = materialize(
        map_batches(examples, _count_words, schema).groupBy("word").agg(*sum_exprs)
    )
    _, total_toxic_words, total_clean_words = word_counts.agg(*sum_exprs).first()
    if not total_toxic_words:
        return {}
    cues = F.array(*(F.expr(f"left(word || ' ', {length})") for length in CUE_LENGTHS))
    candidates = (
        word_counts.withColumn("cue", F.explode(F.array_distinct(cues)))
        .groupBy("cue")
        .agg(*sum_exprs)
        .withColumn(
            "lift",
            F.expr(
                f"toxic_uses / (clean_uses + 1) * {total_clean_words / total_toxic_words}D"
            ),
        )
        .filter(
            f"round(toxic_documents, 6) >= {MIN_TOXIC_DOCUMENTS} AND lift >= {MIN_LIFT}"
        )
    )
    return dict(sorted(candidates.select("cue", "clean_uses").collect()))


def _share_blame(
    bags: pa.Array,
    shares: np.ndarray,
    clean_uses: list[float],
    clean_texts: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR with EM, using cue counts per toxic document and totals for clean ones."""
    cue_indices, counts = (
        field.to_numpy().astype(np.intp) for field in bags.flatten().flatten()
    )
    doc_indices = bags.value_parent_indices().to_numpy()
    toxic_uses = np.bincount(cue_indices, counts * shares[doc_indices], len(clean_uses))
    exposure = toxic_uses + clean_uses + ASSUMED_CLEAN_USES
    weights = 0.1 * (1 - clean_uses / exposure)
    leak = 0.1
    for step in range(steps):
        hazards = leak + np.bincount(
            doc_indices, counts * weights[cue_indices], len(bags)
        )
        posterior_scale = -shares / np.expm1(-hazards)
        leak = max(
            MIN_LEAK, leak * posterior_scale.sum() / (shares.sum() + clean_texts + 1)
        )
        responsibilities = weights * np.bincount(
            cue_indices, counts * posterior_scale[doc_indices], len(weights)
        )
        # Ramp up the discount so that the strongest of several correlated cues is not pruned.
        weights = (
            np.maximum(responsibilities - DISCOUNT * min(1, 2 * step / steps), 0)
            / exposure
        )
    return weights, float(leak)


def _concat_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their byte offsets."""
    joined = pc.binary_join(to_list_array(texts.cast(pa.binary()), [len(texts)]), b"")
    return joined[0].as_py(), lengths_to_offsets(pc.binary_length(texts).to_numpy())


def _split_sentences(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into sentences and return them with the index of each one's source text.

    A sentence ends after a newline, or after a space that follows one of ``.!?``.
    """
    data, offsets = _concat_utf8_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    is_end = byte_values == ord("\n")
    is_terminator = (
        (byte_values == ord("."))
        | (byte_values == ord("!"))
        | (byte_values == ord("?"))
    )
    is_end[1:] |= is_terminator[:-1] & (byte_values[1:] == ord(" "))
    is_boundary = np.append(True, is_end)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    doc_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return to_binary_array(data, boundaries).view(pa.string()), doc_indices


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words with punctuation removed."""
    data, offsets = _concat_utf8_bytes(texts)
    words = TokenizedTexts.split(
        to_binary_array(data.translate(PUNCTUATION_TO_SPACE).lower(), offsets).view(
            pa.string()
        )
    )
    normalized_words = pc.utf8_trim(
        pc.utf8_lower(words.distinct), NON_ASCII_PUNCTUATION
    )
    return TokenizedTexts(normalized_words, words.index, words.offsets)


def _minhash_signatures(texts: pa.Array) -> pa.Array:
    """Compute the MinHash signature of each text's word shingles."""
    words = _tokenize_words(texts)
    distinct_words = words.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
        words.index
    ]
    has_words = words.counts > 0
    starts = words.offsets[:-1][has_words]
    shingle_hashes = word_hashes
    for _ in range(SHINGLE_WORDS - 1):
        previous_hashes = np.roll(shingle_hashes, 1)
        previous_hashes[starts] = 0
        shingle_hashes = previous_hashes * HASH_MULTIPLIER + word_hashes
    signatures = np.zeros((len(texts), MIN_HASHES), np.uint64)
    for hash_index in range(MIN_HASHES):
        shingle_hashes ^= shingle_hashes >> 32
        shingle_hashes *= HASH_MULTIPLIER
        signatures[has_words, hash_index] = np.minimum.reduceat(shingle_hashes, starts)
        signatures[~has_words, hash_index] = hash_index
    return to_list_array(
        signatures.view(np.int64).ravel(), np.full(len(texts), MIN_HASHES)
    )


def _lookup_cue_indices(words: pa.Array, cues: list[str]) -> np.ndarray:
    """Return the index in ``cues`` for each word and prefix length, or -1 if absent or repeated."""
    cue_array = pa.array(cues, pa.string())
    padded_words = pc.binary_join_element_wise(words, "", " ")
    matches = (
        pc.index_in(pc.utf8_slice_codeunits(padded_words, 0, n), cue_array)
        for n in CUE_LENGTHS
    )
    indices = np.column_stack([column.fill_null(-1).to_numpy() for column in matches])
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return indices


def _count_cues(texts: pa.Array, cues: list[str]) -> pa.Array:
    words = _tokenize_words(texts)
    cue_matrix = _lookup_cue_indices(words.distinct, cues)[words.index]
    word_positions, length_indices = np.nonzero(cue_matrix >= 0)
    doc_indices, cue_indices, counts = count_pairs(
        words.owners[word_positions], cue_matrix[word_positions, length_indices]
    )
    entries = pa.StructArray.from_arrays(
        [cue_indices.astype("i4"), counts.astype("i4")], ["cue", "uses"]
    )
    return to_list_array(entries, np.bincount(doc_indices, minlength=len(texts)))


def _count_words(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        words = _tokenize_words(batch["text"])
        doc_indices = words.owners
        in_toxic_doc = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        occurrences = {
            "toxic_documents": count_pairs(
                doc_indices[in_toxic_doc], words.index[in_toxic_doc]
            )[:2],
            "toxic_uses": (doc_indices[in_toxic_doc], words.index[in_toxic_doc]),
            "clean_uses": (doc_indices[~in_toxic_doc], words.index[~in_toxic_doc]),
        }
        sample_weights, vocab_size = batch["share"].to_numpy(), len(words.distinct)
        counts = {
            name: np.bincount(
                word_indices, sample_weights[row_indices], vocab_size
            ).astype(float)
            for name, (row_indices, word_indices) in occurrences.items()
        }
        yield pa.record_batch({"word": words.distinct, **counts})
