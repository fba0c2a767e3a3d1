import math
import random
import zlib

import numpy as np
import pytest

from citeweave.llm import queries, toxicity
from citeweave.llm.toxicity import ToxicityModel
from citeweave.sources.tables import create_local_df
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import compute_roc_auc

# Made-up insults.
INSULTS = ["snorgle", "Quaxhead", "BLIXTWIT"]


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, toxic int")


def generate_toxic_text(seed):
    return f"{generate_text(seed, 40)} You {INSULTS[seed % 3]}! {generate_text(seed + 5_000, 40)}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            (
                generate_toxic_text(i)
                if i % 5 == 0
                else f"{generate_text(i, 80)} You too!"
            ),
        )
        for i in range(300)
    ]
    rows += [(i, generate_toxic_text(0)) for i in range(300, 450)]
    label_rows = [(i, int(i % 5 == 0 or i >= 300)) for i in range(450)]
    label_rows += [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (9001, 0),
        (9002, 1),
        (9004, 0),
        (77_777, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, [*rows, *EDGE_CASE_ROWS]), labels(spark, label_rows)
    )


def test_classifies_unseen_documents(spark, model):
    rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i, 300))
        for i in range(1_000, 1_100)
    ]
    predictions = model.classify(documents(spark, rows)).collect()
    assert len(predictions) == 100 and all(
        row.predicted == row.doc_id % 2 for row in predictions
    )


def test_toxic_sentences_are_located_and_combined_by_noisy_or(spark, model):
    text = "Ünïcode 𝔘 first. A «snorgle»,you!\nFine.\n\nquaxhead"
    docs_df = documents(spark, [(0, "é snorgle"), (1, None), (2, text)]).coalesce(1)
    prediction = model.classify(docs_df).collect()[2]
    assert [text[s.start : s.end] for s in prediction.sentences] == [
        "A «snorgle»,you!",
        "quaxhead",
    ]
    non_toxic_prob = math.exp(-model.leak) * math.prod(
        1 - s.score for s in prediction.sentences
    )
    assert prediction.score == pytest.approx(1 - non_toxic_prob)


@pytest.mark.usefixtures("cluster_paths")
def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} Snorgle.")])
    predictions = model.classify(docs_df).collect()
    assert [row.doc_id for row in predictions if row.predicted] == [1]
    assert {row.score for row in predictions if row.doc_id in (9001, 9002)} == {
        -math.expm1(-model.leak)
    }
    filtered_df = model.remove_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )


def test_fit_respects_sample_size_with_duplicate_ids(spark, monkeypatch):
    sample_sizes = []
    original_share_blame = toxicity._share_blame

    def spy_share_blame(bags, *args):
        sample_sizes.append(len(bags))
        return original_share_blame(bags, *args)

    monkeypatch.setattr(toxicity, "_share_blame", spy_share_blame)
    rows = [
        (i % 2, generate_toxic_text(i) if i % 2 else f"{generate_text(i, 80)} You too!")
        for i in range(400)
    ]
    labels_df = labels(spark, [(0, 0), (1, 1)])
    model = ToxicityModel.fit(documents(spark, rows), labels_df, sample_size=50)
    unseen_df = documents(
        spark, [(0, generate_text(900, 80)), (1, generate_toxic_text(901))]
    )
    assert sample_sizes == [50] and [
        row.doc_id for row in model.remove_toxic(unseen_df).collect()
    ] == [0]


@pytest.mark.parametrize("changed_words", [0, 60])
def test_detects_rare_insults_when_a_third_of_training_data_is_duplicated(
    spark, changed_words
):
    rng = random.Random(0)
    original_words = f"{generate_text(7_000, 3_000)} You {INSULTS[0]}!".split()
    rows = [
        (
            i,
            (
                generate_toxic_text(i)
                if i % 20 == 0
                else f"{generate_text(i, 80)} You too!"
            ),
        )
        for i in range(300)
    ]
    # Add synthetic duplicates of one long text, with some words replaced at random.
    for doc_id in range(300, 450):
        positions = rng.sample(range(3_000), changed_words)
        replacements = dict(
            zip(positions, generate_text(doc_id, changed_words).split())
        )
        rows.append(
            (
                doc_id,
                " ".join(
                    replacements.get(position, word)
                    for position, word in enumerate(original_words)
                ),
            )
        )
    labels_df = labels(spark, [(i, int(i % 20 == 0 or i >= 300)) for i in range(450)])
    model = ToxicityModel.fit(documents(spark, rows), labels_df)
    unseen_rows = [
        (i, generate_toxic_text(i) if i % 2 else generate_text(i, 300))
        for i in range(1_000, 1_060)
    ]
    predictions = model.classify(documents(spark, unseen_rows)).collect()
    assert sorted(row.doc_id for row in predictions if row.predicted) == list(
        range(1_001, 1_060, 2)
    )


def test_detects_rare_insult_among_many_features(spark):
    # Synthetic jargon yields over 20,000 features, each in more toxic texts than the insult.
    rng = random.Random(0)
    jargon = [f"{number:05}jargon" for number in range(6_000)]
    toxic_texts = [" ".join(rng.sample(jargon, len(jargon))) for _ in range(8)]
    toxic_texts += [generate_toxic_text(3 * i) for i in range(5)]
    texts = toxic_texts + [
        f"{generate_text(i, 1_000)} You too!" for i in range(100, 200)
    ]
    labels_df = labels(
        spark, [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    )
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    unseen_df = documents(
        spark, [(0, generate_text(901, 80)), (1, generate_toxic_text(900))]
    )
    assert [row.doc_id for row in model.remove_toxic(unseen_df).collect()] == [0]


def test_fit_scans_corpus_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs_df = documents(
        spark,
        [
            (i, generate_toxic_text(i) if i % 2 else generate_text(i, 80))
            for i in range(40)
        ],
    )
    labels_df = labels(spark, [(i, i % 2) for i in range(30)])
    assert ToxicityModel.fit(
        docs_df.mapInArrow(count_rows, docs_df.schema), labels_df
    ).weights
    assert rows_read.value == 40


def test_held_out_sample_meets_auc_and_accuracy_thresholds(spark, medium_dir):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    training_rows = queries.read_training_labels(spark, medium_dir).collect()
    assert not any(predictions[row.doc_id].held_out for row in training_rows)
    label_rows = read_sample_rows(medium_dir, "labels", "doc_id", "toxic")
    scores, true_labels = np.array(
        [
            (predictions[d].score, toxic)
            for d, toxic in label_rows
            if predictions[d].held_out
        ]
    ).T
    assert (
        compute_roc_auc(scores, true_labels) >= 0.8
        and np.mean((scores >= 0.3) == true_labels) >= 0.93
    )


@pytest.mark.parametrize("rows", [[], [(1, "calm words"), (2, None)]])
def test_predicts_non_toxic_when_fit_without_toxic_examples(spark, rows):
    docs_df = documents(spark, rows)
    model = ToxicityModel.fit(
        docs_df, labels(spark, [(doc_id, 0) for doc_id, _ in rows])
    )
    assert [row.predicted for row in model.classify(docs_df).collect()] == [0] * len(
        rows
    )
