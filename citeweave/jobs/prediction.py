"""Training, saving and applying link classifiers."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.splitting import Split
from citeweave.jobs.ingest import ingest_files
from citeweave.models import classifiers
from citeweave.models.experiments import Holdout
from citeweave.operators.cleaning import filter_complete_papers
from citeweave.operators.features import Featurizer, has_all_features
from citeweave.operators.metrics import classification_report
from citeweave.operators.pairs import (
    ENDPOINT_COLUMNS,
    distinct_pairs,
    filter_binary_labels,
)
from citeweave.runtime.concurrency import run_concurrently
from citeweave.runtime.skew import HotKeys
from citeweave.runtime.workspace import materialize
from citeweave.sources.sinks import write_report, write_table
from citeweave.sources.tables import create_local_df

PREDICTION_COLUMNS = (*ENDPOINT_COLUMNS, "label", "score", "prediction")


def build_model_featurizer(papers: DataFrame, pairs: DataFrame) -> Featurizer:
    """Build a featurizer that produces no null features, for both training and scoring."""
    return Featurizer.prepare(filter_complete_papers(papers), pairs)


def train_model(
    featurizer: Featurizer, pairs: DataFrame, model_type: str
) -> PipelineModel:
    """Fit a classifier on all pairs with label 0 or 1."""
    classifiers.require_known(model_type)
    return classifiers.fit(
        materialize(featurizer.features(filter_binary_labels(pairs))), model_type
    )


def predict_links(
    featurizer: Featurizer,
    candidates: DataFrame,
    model_path: str,
    predictions_path: str,
) -> DataFrame:
    """Score each distinct candidate pair with a saved model and write the predictions."""
    model = PipelineModel.load(model_path)
    pairs = materialize(distinct_pairs(candidates))
    return write_table(
        classifiers.score_pairs(model, featurizer, pairs), predictions_path
    )


def train_and_predict(
    featurizer: Featurizer,
    labeled_pairs: DataFrame,
    candidates: DataFrame,
    model_type: str,
    output: str,
) -> DataFrame:
    """Combine ``train_model`` and ``predict_links`` in a single pass over the papers.

    Writes ``model`` and ``predictions`` to ``output``.
    """
    classifiers.require_known(model_type)
    pairs = materialize(distinct_pairs(candidates))
    training_features, candidate_features = featurizer.features_of_each(
        filter_binary_labels(labeled_pairs), pairs
    )
    classifiers.fit(training_features, model_type).save(f"{output}/model")
    return predict_from_features(
        candidate_features, pairs, f"{output}/model", f"{output}/predictions"
    )


def predict_from_features(
    features_df: DataFrame, pairs: DataFrame, model_path: str, predictions_path: str
) -> DataFrame:
    """Like ``predict_links``, for materialized distinct pairs and precomputed non-null features."""
    model = PipelineModel.load(model_path)
    hot_keys = HotKeys.find(pairs, *ENDPOINT_COLUMNS)
    return write_table(
        classifiers.attach_scores(model, features_df, pairs, hot_keys), predictions_path
    )


def predict_from_files(
    spark: SparkSession,
    papers_path: str,
    labeled_path: str,
    candidates_path: str,
    output: str,
    line_separator: str | None = None,
    *,
    model: str = "logistic_regression",
    training_fraction: float = 0.7,
) -> DataFrame:
    """Run the end-to-end supervised job, from the three raw files to a prediction per candidate.

    ``output`` becomes a data directory with the typed inputs. The job also writes the
    ``input_rows`` report, the outputs of ``evaluate_model`` and ``candidate_predictions`` there.
    Malformed lines and rows with a null feature go under ``quarantine``.

    Returns the held-out examples and the distinct candidates, distinguished by ``pair_set``.
    """
    classifiers.require_known(model)
    split = Split(training_fraction)
    inputs = ingest_files(
        spark, papers_path, labeled_path, candidates_path, output, line_separator
    )
    featurizer = Featurizer.prepare(inputs.papers, inputs.edges)
    pairs = inputs.labeled_pairs.unionByName(
        inputs.candidate_pairs, allowMissingColumns=True
    )
    features_df = materialize(featurizer.features(pairs))
    examples = filter_binary_labels(features_df.filter(has_all_features()))
    incomplete_df = features_df.filter(~has_all_features())
    test_predictions, _, _ = run_concurrently(
        spark,
        [
            lambda: evaluate_model(
                Holdout.of(examples, split.is_training), model, output
            ),
            lambda: write_table(
                incomplete_df, f"{output}/quarantine/incomplete_features"
            ),
            lambda: inputs.report_rows(output),
        ],
    )
    candidate_predictions = predict_from_features(
        features_df.filter("label IS NULL").filter(has_all_features()),
        materialize(distinct_pairs(inputs.candidate_pairs)),
        f"{output}/model",
        f"{output}/candidate_predictions",
    )
    result_columns = ("score", "prediction")
    test_results = test_predictions.selectExpr(
        "'test' AS pair_set",
        *ENDPOINT_COLUMNS,
        "label",
        "true AS scorable",
        *result_columns,
    )
    return test_results.union(
        candidate_predictions.selectExpr(
            "'candidate'", *ENDPOINT_COLUMNS, "NULL", "scorable", *result_columns
        )
    )


def evaluate_model(holdout: Holdout, model_type: str, output: str) -> DataFrame:
    """Fit a classifier on the training set and return the scored test set.

    Writes ``model``, ``predictions``, and the ``feature_weights`` and ``metrics`` reports to
    ``output``.
    """
    spark = holdout.train.sparkSession
    model = classifiers.fit(holdout.train, model_type)

    def score_and_evaluate() -> DataFrame:
        scored = classifiers.score(model, holdout.test).select(*PREDICTION_COLUMNS)
        saved_predictions = write_table(
            scored.withColumn("model", F.lit(model_type)), f"{output}/predictions"
        )
        models_df = create_local_df(spark, [(model_type,)], "model string")
        write_report(
            classification_report(saved_predictions, models_df), f"{output}/metrics"
        )
        return saved_predictions.drop("model")

    def save_model() -> None:
        model.save(f"{output}/model")
        write_report(
            classifiers.feature_weights(spark, model), f"{output}/feature_weights"
        )

    predictions, _ = run_concurrently(spark, [score_and_evaluate, save_model])
    return predictions
