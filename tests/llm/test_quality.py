import numpy as np
import pytest

from citeweave.llm import queries
from citeweave.llm.quality import QualityModel
from citeweave.llm.weak_labels import LabelModel, fit_logistic_regression, sigmoid
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_sample_rows


def generate_low_quality_text(seed):
    """Generate low-quality text: a navigation menu, all caps, symbol noise or repeated words."""
    words = generate_text(seed, 60).split()
    return [
        " / ".join(words),
        " ".join(word.upper() + "?!" for word in words),
        " ".join(f"~~{word}~~" for word in words),
        " ".join(word for word in words[:8] for _ in range(9)),
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.8, 0.6, 0.9])
    specificity = np.array([0.9, 0.7, 0.6, 0.85])
    y_true = rng.random((60_000, 1)) < 0.7
    is_correct = rng.random((60_000, 4)) < np.where(y_true, sensitivity, specificity)
    votes = np.where(is_correct == y_true, 1, -1) * (rng.random((60_000, 4)) < 0.8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, sigmoid(patterns.sum(axis=1)))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.02)
    assert model.specificity == pytest.approx(specificity, abs=0.02)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == y_true[:, 0]).mean() > (
        majority_preds == y_true[:, 0]
    ).mean()


def test_logistic_regression_fits_soft_labels():
    features = np.arange(900) % 3
    targets = np.tile([0.1, 0.5, 0.8], 300)
    weights = fit_logistic_regression(
        np.ones(900, int), features, np.ones(900), targets, 4
    )
    assert sigmoid(weights) == pytest.approx([0.1, 0.5, 0.8, 0.5], abs=0.01)


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_predictions_match_held_out_sample_labels(spark, request, folder):
    folder = request.getfixturevalue(folder)
    predictions = dict(
        queries.quality_scores(spark, folder).select("doc_id", "keep").collect()
    )
    labels = read_sample_rows(folder, "labels", "doc_id", "quality")
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id, label in labels
                    if label == quality
                ]
            )
            >= 0.97
        )


@pytest.mark.usefixtures("cluster_paths")
def test_classifies_unseen_texts_and_edge_case_rows(spark):
    train_rows = [
        *EDGE_CASE_ROWS,
        *(
            (i, generate_low_quality_text(i) if i < 80 else generate_text(i, 80))
            for i in range(400)
        ),
    ]
    model = QualityModel.fit(documents(spark, train_rows), sample_size=300)
    test_rows = [
        (i, generate_low_quality_text(i) if i < 520 else generate_text(i, 60))
        for i in range(500, 560)
    ]
    predictions = model.classify(
        documents(spark, [*test_rows, *EDGE_CASE_ROWS])
    ).collect()
    assert len(predictions) == len(test_rows) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    rows_by_id = {row.doc_id: row for row in predictions}
    assert (
        all(rows_by_id[i].keep == (i >= 520) for i, _ in test_rows)
        and rows_by_id[2**63 - 1].keep
    )
    assert [rows_by_id[blank_id].score for blank_id in (9001, 9002, 9003)] == [0, 0, 0]


def test_retains_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [(i, generate_text(i, 5 + i)) for i in range(150)])
    assert all(
        row.keep for row in QualityModel.fit(docs_df).classify(docs_df).collect()
    )


def test_handles_empty_corpus(spark):
    model = QualityModel.fit(documents(spark, []))
    assert model.classify(documents(spark, [])).collect() == []
    assert model.classify(documents(spark, [(1, "word")])).collect() == [(1, 0.5, True)]
