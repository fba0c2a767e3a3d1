"""A weakly supervised text quality classifier that needs no labelled data.

Overlapping heuristics vote on every document. Their accuracies are estimated from their agreement,
and the resulting posterior labels train a linear scorer on hashed words and word shapes. The scorer
also generalises to texts on which the heuristics abstain.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from citeweave.functions.expressions import uniform
from citeweave.llm.batches import (
    TokenizedTexts,
    to_list_array,
    count_pairs,
    apply_text_udf,
)
from citeweave.llm.tables import sanitize_text
from citeweave.llm.weak_labels import (
    ABSTAIN,
    NO,
    YES,
    LabelModel,
    fit_logistic_regression,
    sigmoid,
)

LANGUAGES = ("english", "german", "french", "spanish", "italian", "portuguese", "dutch")
PUNCTUATION = string.punctuation + "¡¿«»‘’“”„–—…"
SENTENCE_TERMINATORS = [".", "!", "?"]

# A word shape is a bitmask of these flags plus a leading/trailing punctuation count, capped at 3.
ALPHABETIC, CAPITALISED, UPPER_CASE, ENDS_SENTENCE, REPEATS, ECHOES = (
    4 << bit for bit in range(6)
)
NUM_WORD_SHAPES = 256

# Feature vector layout: the bias, then the word shapes, then the word hash buckets.
FIRST_SHAPE = 1
FIRST_WORD = 1 + NUM_WORD_SHAPES
DIMENSIONS = 2**17
SPARSE_FEATURES_TYPE = "array<struct<feature: bigint, value: double>>"


@dataclass(frozen=True)
class ThresholdLabeller:
    """Votes yes if a text's ``measure`` is ``good`` or better, and no if it is ``bad`` or worse."""

    measure: str
    good: float
    bad: float
    min_words: int = 10

    def votes(self, values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return one vote per text, abstaining on short texts and values between the thresholds."""
        normalised = (values - self.bad) / (self.good - self.bad)
        conditions = [word_counts < self.min_words, normalised >= 1, normalised <= 0]
        return np.select(conditions, [ABSTAIN, YES, NO], ABSTAIN)


# Every measure is an average over the words of a text.
LABELLERS = (
    ThresholdLabeller("punctuation_marks", good=0.35, bad=0.8),
    ThresholdLabeller("alphabetic_words", good=0.9, bad=0.7),
    ThresholdLabeller("upper_case_words", good=0.1, bad=0.5),
    ThresholdLabeller("plain_words", good=0.85, bad=0.65),
    ThresholdLabeller("stop_words", good=0.12, bad=0.04, min_words=30),
    ThresholdLabeller("repeated_words", good=0.05, bad=0.25),
    ThresholdLabeller("repeated_pairs", good=0.2, bad=0.6),
    ThresholdLabeller("sentence_ends", good=0.02, bad=0.004, min_words=100),
)


@dataclass(frozen=True)
class QualityModel:
    """The estimated ``LABELLERS`` accuracies and the scorer weights trained on their labels."""

    labellers: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        sample_size: int = 4000,
        languages: Sequence[str] = LANGUAGES,
    ) -> QualityModel:
        """Estimate the accuracies on every ``text``, and train on at most ``sample_size`` texts.

        The sample is selected by text hash, deduplicated, and independent of the partitioning. If
        ``documents`` is empty, the model scores every non-blank text 0.5.
        """
        stop_words = [
            w
            for language in languages
            for w in StopWordsRemover.loadDefaultStopWords(language)
        ]
        votes = apply_text_udf(
            functools.partial(_apply_labellers, stop_words=stop_words), "array<bigint>"
        )
        # Safe to collect: at most 3**8 rows, regardless of the number of documents.
        vote_patterns = sorted(
            documents.select(votes.alias("votes")).groupBy("votes").count().collect()
        )
        vote_matrix = np.array([row[0] for row in vote_patterns], int).reshape(
            -1, len(LABELLERS)
        )
        counts = np.array([row[1] for row in vote_patterns], int)
        # Each type of bad text passes the heuristics for other types, so majority vote would keep it.
        label_model = LabelModel.fit(
            vote_matrix, counts, first_guess=0.3 ** (vote_matrix == NO).sum(axis=1)
        )

        sample = (
            documents.select(sanitize_text())
            .withColumn("draw", uniform("text"))
            .filter(F.col("draw") < sample_size / max(int(counts.sum()), 1))
            .distinct()
            .select(
                "draw",
                votes.alias("votes"),
                apply_text_udf(_extract_features, SPARSE_FEATURES_TYPE).alias(
                    "entries"
                ),
            )
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
        entries = sample["entries"].combine_chunks()
        features, values = (field.to_numpy() for field in entries.flatten().flatten())
        sampled_votes = (
            pc.list_flatten(sample["votes"]).to_numpy().reshape(-1, len(LABELLERS))
        )
        targets = label_model.posterior(sampled_votes)
        feature_counts = entries.value_lengths().to_numpy()
        return cls(
            label_model,
            fit_logistic_regression(
                feature_counts, features, values, targets, DIMENSIONS, 0.02
            ),
        )

    def score(self) -> Column:
        """Return the probability that ``text`` is high quality, or 0 if it is null or blank."""
        return apply_text_udf(
            functools.partial(_score_texts, weights=self.weights), "double"
        )

    def classify(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id, score, keep`` for every row, regardless of id; equal texts score equally."""
        scored_df = documents.select("doc_id", self.score().alias("score"))
        return scored_df.withColumn("keep", F.col("score") >= threshold)


def _compute_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Compute each word's shape bitmask.

    ``REPEATS`` marks a word equal to the previous one. ``ECHOES`` marks the second word of a bigram
    that occurred earlier in the same text.
    """

    def to_flag(mask: pa.Array, bit: int) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False) * bit

    trimmed = pc.utf8_trim(words.distinct, PUNCTUATION)
    lengths = pc.utf8_length(trimmed).to_numpy()
    last_chars = pc.utf8_slice_codeunits(words.distinct, -1)
    shapes = (
        np.minimum(pc.utf8_length(words.distinct).to_numpy() - lengths, 3)
        + to_flag(pc.utf8_is_alpha(pc.utf8_slice_codeunits(trimmed, 0, 1)), ALPHABETIC)
        + to_flag(pc.utf8_is_title(trimmed), CAPITALISED)
        + to_flag(pc.utf8_is_upper(trimmed), UPPER_CASE) * (lengths > 1)
        + to_flag(pc.is_in(last_chars, pa.array(SENTENCE_TERMINATORS)), ENDS_SENTENCE)
    )[words.index]

    text_idx = words.owners
    bigram_ends = np.flatnonzero(text_idx[1:] == text_idx[:-1]) + 1
    prev_words = words.index[bigram_ends - 1]
    curr_words = words.index[bigram_ends]
    shapes[bigram_ends[prev_words == curr_words]] += REPEATS
    bigram_ids = (
        pa.array(prev_words * len(words.distinct) + curr_words)
        .dictionary_encode()
        .indices.to_numpy()
    )
    bigram_ids, positions, _ = count_pairs(bigram_ids, bigram_ends)
    is_repeated_bigram = (bigram_ids[1:] == bigram_ids[:-1]) & (
        np.diff(text_idx[positions]) == 0
    )
    shapes[positions[1:][is_repeated_bigram]] += ECHOES
    return shapes


def _apply_labellers(texts: pa.Array, stop_words: list[str]) -> pa.Array:
    words = TokenizedTexts.split(texts)
    shapes = _compute_word_shapes(words)
    punctuation_counts = shapes % ALPHABETIC
    is_stop_word = pc.is_in(
        pc.utf8_lower(words.distinct), pa.array(stop_words, pa.string())
    )
    word_measures = {
        "punctuation_marks": punctuation_counts,
        "alphabetic_words": shapes & ALPHABETIC > 0,
        "upper_case_words": shapes & UPPER_CASE > 0,
        "plain_words": (shapes & (ALPHABETIC | UPPER_CASE | REPEATS) == ALPHABETIC)
        & (punctuation_counts < 3),
        "stop_words": is_stop_word.to_numpy(zero_copy_only=False)[words.index],
        "repeated_words": shapes & REPEATS > 0,
        "repeated_pairs": shapes & ECHOES > 0,
        "sentence_ends": shapes & ENDS_SENTENCE > 0,
    }
    word_counts = words.counts
    votes = [
        labeller.votes(
            words.totals(word_measures[labeller.measure]) / np.maximum(word_counts, 1),
            word_counts,
        )
        for labeller in LABELLERS
    ]
    return to_list_array(
        np.column_stack(votes).ravel(), np.full(len(texts), len(LABELLERS))
    )


def _word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices of each word's shape and of its hashed lower-case form."""
    lowercased = (
        pc.utf8_lower(words.distinct).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    buckets = np.fromiter(map(xxh32_intdigest, lowercased), np.int64) % (
        DIMENSIONS - FIRST_WORD
    )
    return FIRST_SHAPE + _compute_word_shapes(words), FIRST_WORD + buckets[words.index]


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return a sparse vector per text with the fraction of its words that have each feature."""
    words = TokenizedTexts.split(texts)
    features = np.concatenate([np.zeros_like(words.index), *_word_features(words)])
    text_idx, features, counts = count_pairs(np.tile(words.owners, 3), features)
    frequencies = counts / words.counts[text_idx]
    entries = pa.StructArray.from_arrays([features, frequencies], ["feature", "value"])
    return to_list_array(entries, np.bincount(text_idx, minlength=len(texts)))


def _score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    words = TokenizedTexts.split(texts)
    shape_features, hashed_features = _word_features(words)
    mean_weight = words.totals(
        weights[shape_features] + weights[hashed_features]
    ) / np.maximum(words.counts, 1)
    return pa.array(np.where(words.counts > 0, sigmoid(weights[0] + mean_weight), 0.0))
