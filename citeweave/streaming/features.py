"""Streaming featurization and scoring of reported pairs against stored papers and links."""

import uuid
from contextvars import copy_context
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from citeweave.jobs.prediction import build_model_featurizer, train_model
from citeweave.models.classifiers import require_known, score_pairs
from citeweave.operators.audit import with_missing_endpoint
from citeweave.operators.features import FEATURE_SCHEMA, Featurizer
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    distinct_pairs,
    distinct_endpoint_ids,
)
from citeweave.runtime.clustering import IdFilter
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import freeing_shuffles
from citeweave.sources.tables import (
    LABELED_PAIRS_SCHEMA,
    PAIR_REPORTS_SCHEMA,
    create_local_df,
)
from citeweave.streaming.feed import ReportStreamJob

REPORT_SCHEMA = f"report_id bigint, {LABELED_PAIRS_SCHEMA}"


class BatchFeaturizerProvider:
    """Provides a featurizer for the pairs in each micro-batch.

    A run often consists of a single backlog batch. If the first batch has too many endpoints for an
    id lookup, it is featurized directly from the papers. All other batches use profiles that are
    materialized once, sorted by id. The source papers must stay in place until then.
    """

    def __init__(self, base_featurizer: Featurizer) -> None:
        self.whole = base_featurizer
        self._is_first = True
        # The materialized tables must outlive the scratch scope of the batch that creates them.
        self._job_scope = copy_context()

    def for_batch(self, batch_df: DataFrame) -> Featurizer:
        """Return a featurizer that covers at least the endpoints of the batch's pairs."""
        is_backlog = (
            self._is_first
            and IdFilter.of(distinct_endpoint_ids(batch_df)).listed is None
        )
        featurizer = self.whole if is_backlog else self._stored
        self._is_first = False
        return featurizer.narrowed_to(batch_df)

    @cached_property
    def _stored(self) -> Featurizer:
        return self._job_scope.run(self.whole.clustered)


class ReportFeaturesJob(ReportStreamJob):
    """Appends each report's link features to ``features``.

    Reports that reference an unknown paper go to ``quarantine``.
    """

    def __init__(self, papers: DataFrame, pairs: DataFrame, folder: str) -> None:
        super().__init__(papers.sparkSession, folder)
        self.featurizers = BatchFeaturizerProvider(Featurizer.prepare(papers, pairs))
        self.features = self._log("features", f"{REPORT_SCHEMA}, {FEATURE_SCHEMA}")
        self.quarantine = self._log(
            "quarantine", f"{PAIR_REPORTS_SCHEMA}, missing string"
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        featurizer = self.featurizers.for_batch(batch_df)
        hot_keys = HotKeys.find(batch_df, *ENDPOINT_COLUMNS)
        pair_features_df = featurizer.features_of_distinct(
            distinct_pairs(batch_df), hot_keys
        )
        report_features_df = hot_keys.lookup(
            batch_df, pair_features_df, ENDPOINT_COLUMNS
        )
        flagged_df = with_missing_endpoint(batch_df, featurizer.profiles.rows, hot_keys)
        run_concurrently(
            self.spark,
            [
                lambda: self.features.commit(version, report_features_df),
                lambda: self.quarantine.commit(
                    version, flagged_df.filter("missing IS NOT NULL")
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self.features.read()


class ReportScoringJob(ReportStreamJob):
    """Appends a prediction for each report to ``predictions``.

    The first run trains and saves a model of the given kind. Later runs load that same model.
    """

    def __init__(
        self, papers: DataFrame, pairs: DataFrame, folder: str, kind: str
    ) -> None:
        require_known(kind)
        super().__init__(papers.sparkSession, folder)
        with freeing_shuffles(self.spark):
            self.featurizers = BatchFeaturizerProvider(
                build_model_featurizer(papers, pairs)
            )
            self.model = PipelineModel.load(self._saved_model(pairs, kind))
        schema = f"{REPORT_SCHEMA}, scorable boolean, score double, prediction int"
        self.predictions = self._log("predictions", schema)

    def store(self, batch_df: DataFrame, version: int) -> None:
        with freeing_shuffles(self.spark):
            scored_df = score_pairs(
                self.model, self.featurizers.for_batch(batch_df), batch_df
            )
            self.predictions.commit(version, scored_df)

    def result(self) -> DataFrame:
        return self.predictions.read()

    def _saved_model(self, pairs: DataFrame, kind: str) -> str:
        """Return the model path, training and saving a model if none is registered.

        The model name is committed last, so a partially saved model is never loaded.
        """
        registry = self._log("model_in_use", "name string")
        if not registry.has(0):
            model_name = f"{kind}-{uuid.uuid4().hex}"
            train_model(self.featurizers.whole, pairs, kind).save(
                f"{self.folder}/models/{model_name}"
            )
            registry.commit(
                0, create_local_df(self.spark, [(model_name,)], registry.schema)
            )
        return f"{self.folder}/models/{registry.read().first().name}"
