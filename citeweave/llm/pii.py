"""Detect and redact personally identifiable information (PII) using weak supervision.

E-mail addresses, IP addresses, card numbers and international phone numbers are detected by rules.
For names, secrets and the other learned entity types, a regex, a gazetteer and a context labeller
vote on each candidate. Expectation-maximisation estimates each labeller's reliability per entity
type, and the posterior labels train a span classifier on the votes, shape and neighbouring words.

Text is processed only with DataFrame expressions, and applying the model needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from citeweave.functions.expressions import bind_once, uniform
from citeweave.llm.arrays import prefix_scan, span, extract_substrings
from citeweave.llm.pii_kinds import (
    RULE_BASED_ENTITY_TYPES,
    LEARNED_ENTITY_TYPES,
    RuleBasedEntityType,
    RegexLabeller,
    LearnedEntityType,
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
from citeweave.runtime.workspace import materialize

CONTEXT_CHARS = 48

# Feature vector layout: the bias, a one-hot vote (three slots) per labeller, then hashed features.
LABELLERS = ("regex", "gazetteer", "context")
FIRST_TRAIT = 1 + 3 * len(LABELLERS)
DIMENSIONS = 1024

# Scale down hashed features so that, under the ridge penalty, votes dominate in unseen contexts.
FEATURE_SCALES = np.where(np.arange(DIMENSIONS) < FIRST_TRAIT, 1.0, 0.25)

EntityType = RuleBasedEntityType | LearnedEntityType


@dataclass(frozen=True)
class PiiModel:
    """Labeller ``reliabilities`` and classifier ``weights`` for each learned entity type."""

    reliabilities: dict[str, LabelModel]
    weights: dict[str, np.ndarray]

    @classmethod
    def fit(cls, documents: DataFrame, examples_per_vote: int = 1000) -> PiiModel:
        """Fit the model, estimating reliabilities on all candidates in the ``text`` column.

        The classifier is trained on a hash-based stratified sample of at most ``examples_per_vote``
        distinct candidates per entity type and vote pattern; there are 27 patterns per type. The
        model never reports an entity type that has no candidates in the training documents.
        """
        candidates_df = materialize(
            documents.select(
                F.inline(_detect_entities(LEARNED_ENTITY_TYPES, _extract_candidates))
            )
            .groupBy("kind", "votes", "features")
            .count()
        )
        strata_df = candidates_df.groupBy("kind", "votes").agg(
            F.sum("count").alias("total"), F.count("*").alias("size")
        )
        vote_patterns = strata_df.collect()
        examples = (
            candidates_df.join(F.broadcast(strata_df), ["kind", "votes"])
            .withColumn("place", uniform("features") * F.col("size"))
            .filter(F.col("place") < examples_per_vote)
            .orderBy("place")
            .take(examples_per_vote * len(vote_patterns))
        )

        reliabilities, weights = {}, {}
        for kind in LEARNED_ENTITY_TYPES:
            reliabilities[kind.name], weights[kind.name] = _fit_entity_model(
                sorted(row for row in vote_patterns if row.kind == kind.name),
                sorted(row for row in examples if row.kind == kind.name),
            )
        return cls(reliabilities, weights)

    def spans(self) -> Column:
        """Return the ``kind, start, end`` PII spans in ``text``, ordered by entity type and start.

        Offsets are in code points, and the end is exclusive. Matches of one entity type are
        leftmost and non-overlapping; spans of different types may overlap. A null or empty text
        has no spans.
        """
        return _detect_entities(
            [*RULE_BASED_ENTITY_TYPES, *LEARNED_ENTITY_TYPES], self._accepted
        )

    def detect(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, spans`` for every row, including those with a null or duplicate id."""
        return documents.select("doc_id", self.spans().alias("spans"))

    def redact(self, documents: DataFrame) -> DataFrame:
        """Return all rows, with each PII span in ``text`` replaced by a tag such as ``<EMAIL>``.

        Overlapping spans are merged and take the tag of the earliest, with ties going to the
        longest. Null texts stay null.
        """
        return documents.withColumn("text", bind_once(self.spans(), _redact_spans))

    def _accepted(self, text: Column, kind: EntityType) -> Column:
        if isinstance(kind, RuleBasedEntityType):
            matches = F.filter(
                _extract_matches(text, kind), lambda match: kind.is_valid(match.value)
            )
        else:
            weights_csv = F.lit(
                ",".join(map(repr, self.weights[kind.name].round(6).tolist()))
            )
            weights = F.split(weights_csv, ",").cast("array<double>")

            def log_odds(match: Column) -> Column:
                return F.aggregate(
                    match.features, F.lit(0.0), lambda acc, i: acc + weights[i]
                )

            matches = F.filter(
                _extract_candidates(text, kind), lambda match: log_odds(match) > 0
            )
        return F.transform(matches, lambda match: F.struct(*_span_columns(match)))


def _fit_entity_model(
    vote_patterns: list[Row], examples: list[Row]
) -> tuple[LabelModel, np.ndarray]:
    def to_vote_matrix(rows: list[Row]) -> np.ndarray:
        return np.array([row.votes for row in rows], int).reshape(-1, len(LABELLERS))

    votes = to_vote_matrix(vote_patterns)
    counts = np.array([row.total for row in vote_patterns], int)
    # Initialise with a majority vote, treating ties as negative.
    model = LabelModel.fit(
        votes, counts, first_guess=sigmoid(4.0 * votes.sum(axis=1) - 2)
    )
    feature_counts = np.array([len(row.features) for row in examples], int)
    features = np.array([feature for row in examples for feature in row.features], int)
    # A candidate with no positive vote is a negative example, regardless of the class prior.
    targets = model.posterior(to_vote_matrix(examples)) * (
        to_vote_matrix(examples) == YES
    ).any(axis=1)
    weights = fit_logistic_regression(
        feature_counts, features, FEATURE_SCALES[features], targets, DIMENSIONS
    )
    return model, weights * FEATURE_SCALES


def _detect_entities(
    entity_types: Sequence[EntityType],
    extract_fn: Callable[[Column, EntityType], Column],
) -> Column:
    """Run ``extract_fn`` on ``text`` for each entity type whose ``clue`` prefilter matches."""
    prefilters = sorted({kind.clue for kind in entity_types})

    def search(text: Column) -> Column:
        def extract_all_types(prefilter_hits: Column) -> Column:
            matches_per_type = (
                F.when(
                    prefilter_hits[prefilters.index(kind.clue)], extract_fn(text, kind)
                )
                for kind in entity_types
            )
            return F.flatten(F.array_compact(F.array(*matches_per_type)))

        return bind_once(
            F.array(*(text.rlike(prefilter) for prefilter in prefilters)),
            extract_all_types,
        )

    return bind_once(sanitize_text(), search)


def _extract_matches(text: Column, kind: EntityType) -> Column:
    """Return ``kind, start, end, value, before, after`` per match; context stops at adjacent ones."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            F.slice(prefix_scan(offset_deltas), 2, F.size(values)), build_match
        )

    def split_and_locate(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, kind.pattern))
        return bind_once(gaps, lambda bound_gaps: locate_matches(values, bound_gaps))

    return bind_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), split_and_locate
    )


def _extract_candidates(text: Column, kind: LearnedEntityType) -> Column:
    """Return ``kind, start, end, votes, features`` for each match."""

    def build_candidate(match: Column) -> Column:
        def add_features(votes: Column) -> Column:
            vote_features = [2 + 3 * i + votes[i] for i in range(len(LABELLERS))]
            hashed_features = [
                FIRST_TRAIT
                + F.pmod(F.hash(F.lit(i), feature), DIMENSIONS - FIRST_TRAIT)
                for i, feature in enumerate(_match_features(match))
            ]
            features = F.array(F.lit(0), *vote_features, *hashed_features)
            return F.struct(
                *_span_columns(match), votes.alias("votes"), features.alias("features")
            )

        votes = F.array(
            _apply_labeller(kind.regex, match.value),
            _apply_labeller(kind.gazetteer, match.value),
            _apply_labeller(kind.context, match.before),
        )
        return bind_once(votes, add_features)

    return F.transform(_extract_matches(text, kind), build_candidate)


def _apply_labeller(labeller: RegexLabeller, text: Column) -> Column:
    is_yes = text.rlike(labeller.yes)
    is_no = text.rlike(labeller.no)
    return F.when(is_yes, YES).when(is_no, NO).otherwise(ABSTAIN)


def _match_features(match: Column) -> list[Column]:
    """Return a match's shape, its prefix, and the words before and after it."""
    shape = F.regexp_replace(
        F.regexp_replace(match.value, r"\p{L}+", "a"), r"\p{N}+", "0"
    )
    return [
        F.left(shape, F.lit(8)),
        F.left(match.value, F.lit(4)),
        F.regexp_extract(match.before, r"(\p{L}++)\P{L}*+\z", 1),
        F.regexp_extract(match.after, r"\p{L}+", 0),
    ]


def _redact_spans(spans: Column) -> Column:
    def replace_with_tags(sorted_spans: Column, max_ends: Column) -> Column:
        """Replace spans with tags. ``max_ends[i]`` is the largest end offset before span ``i``."""
        starts = F.array_append(sorted_spans.start, F.length(sanitize_text()))
        gaps = F.zip_with(
            max_ends,
            starts,
            lambda max_end, start: span(max_end, F.greatest(max_end, start)),
        )
        tags = F.transform(
            sorted_spans,
            lambda entity, i: F.when(
                entity.start >= max_ends[i], F.format_string("<%S>", entity.kind)
            ),
        )
        gap_texts = extract_substrings(sanitize_text(), gaps)
        return F.array_join(
            F.zip_with(gap_texts, tags, lambda gap, tag: F.concat_ws("", gap, tag)), ""
        )

    def sort_key(entity: Column) -> Column:
        return F.struct(
            entity.start.alias("start"),
            (-entity.end).alias("reach"),
            entity.alias("span"),
        )

    def merge_and_replace(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: replace_with_tags(sorted_spans, max_ends),
        )

    redacted_text = bind_once(
        F.sort_array(F.transform(spans, sort_key))["span"], merge_and_replace
    )
    return F.when(F.size(spans) > 0, redacted_text).otherwise(F.col("text"))


def _span_columns(match: Column) -> list[Column]:
    return [match[name].alias(name) for name in ("kind", "start", "end")]
