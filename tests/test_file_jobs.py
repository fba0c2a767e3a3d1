"""Tests for the file ingestion and output jobs, run through the API and the CLI."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from citeweave import cli
from citeweave.jobs.ingest import load_parsed
from citeweave.plans import analysis, features, ingest
from citeweave.runtime import settings
from citeweave.sources import text_files
from tests.support import compute_roc_auc, run_reference_sql, rows_of

# Synthetic test data, with deliberately malformed lines.
PAPER_CSV = """\
1,2000,The graph of graph,"Ann,Bob",Phys Rev,graph graph walk
2,2003,graph graph cut,"Bob, Ann",Phys Lett,a graph Graph
3,1998,night,,,
4,1998,nacht,Cy,,night walk
5,bad,"a \\"quoted\\", title",,"",x,extra
"""
VALID_LINES = "1 2 1\n2 1 1\n1 3 1\n2 3 0\n2 3 0\n3 4 0\n4 4 1\n1 9 1\n5 5 0\n"
LABELED_LINES = VALID_LINES + "\n# note\n8\t9\t1\nx\n"
CANDIDATE_LINES = "1 4\r\n2 4 extra\r\n7\r\n"


@pytest.fixture(autouse=True)
def undo_command_line_settings(spark):
    yield
    for name in settings.RECOMMENDED_SETTINGS:
        spark.conf.unset(name)


@pytest.fixture
def inputs(tmp_path):
    files = {
        "papers.csv": PAPER_CSV,
        "labeled.txt": LABELED_LINES,
        "asked.txt": CANDIDATE_LINES,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    return [str(tmp_path / name) for name in files]


def test_malformed_records_keep_parseable_fields(spark, inputs):
    malformed_row = text_files.read_papers(spark, inputs[0]).where("id = 5").first()
    assert malformed_row == (5, None, 'a "quoted", title', None, None, "x")


@pytest.mark.parametrize(
    ("read", "row_count", "quarantined"),
    [
        (text_files.read_labeled_pairs, 9, ["", "# note", "8\t9\t1", "x"]),
        (text_files.read_candidate_pairs, 9, ["", "# note", "8\t9\t1", "x"]),
        (text_files.read_edge_list, 10, ["x"]),
    ],
)
def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(
    spark, inputs, tmp_path, read, row_count, quarantined
):
    parsed = read(spark, inputs[1])
    output = tmp_path / "out"
    with pytest.raises(
        text_files.MalformedLineError, match="labeled.txt: expected the integers"
    ):
        load_parsed(parsed, str(output), "rows", strict=True)
    assert not output.exists()
    assert load_parsed(parsed, str(output), "rows").count() == row_count
    assert sorted(pd.read_parquet(output / "quarantine" / "rows").line) == quarantined


def test_parses_multiple_formats_without_rescanning_file(spark, inputs):
    formats = [text_files.LABELED_PAIR_FORMAT, text_files.EDGE_LIST_FORMAT]
    readers = [text_files.read_labeled_pairs, text_files.read_edge_list]
    for parsed, read in zip(
        text_files.parse_file_in_formats(spark, inputs[1], formats),
        readers,
        strict=True,
    ):
        direct = read(spark, inputs[1])
        for actual, expected in [
            (parsed.rows, direct.rows),
            (parsed.malformed, direct.malformed),
        ]:
            assert actual.dtypes == expected.dtypes and rows_of(actual) == rows_of(
                expected
            )
            assert not any(name.endswith("labeled.txt") for name in actual.inputFiles())


def test_strict_load_accepts_clean_files_and_never_overwrites(spark, tmp_path):
    (tmp_path / "pairs.txt").write_text("1 2\n+3 -4 note\n")
    parsed = text_files.read_candidate_pairs(spark, f"{tmp_path}/pairs.txt")
    loaded_df = load_parsed(parsed, str(tmp_path), "rows", strict=True)
    with pytest.raises(AnalysisException, match="already exists"):
        load_parsed(parsed, str(tmp_path), "rows")
    assert sorted(loaded_df.collect()) == [(1, 2), (3, -4)]


def test_feature_selection_cli_end_to_end(spark, inputs, tmp_path, capsys):
    output = tmp_path / "out"
    arguments = [
        "select_features_from_files",
        *inputs,
        str(output),
        "--training-fraction",
        "0.5",
    ]
    assert cli.main(arguments) == 0
    assert "selected slot 1: authors_intersection" in capsys.readouterr().out

    counts = dict(spark.read.json(f"{output}/input_rows").collect())
    assert counts == {"papers": 5, "labeled_pairs": 9, "candidate_pairs": 2}
    vectors = pd.read_parquet(output / "vectors")
    assert len(vectors) == 7 and set(vectors.split_name) == {"train", "test"}
    assert [list(v) for v in vectors.selected_features] == [
        [v[1]] for v in vectors.features
    ]
    assert list(pd.read_parquet(output / "quarantine" / "incomplete_features").src) == [
        5
    ]
    assert (
        spark.read.json(f"{output}/feature_ranking").where("selected").first().slot == 1
    )

    assert cli.main(arguments) == 2
    assert "not empty" in capsys.readouterr().err


def test_supervised_link_prediction_from_raw_files(spark, small_dir, tmp_path):
    result = ingest.predict_links_from_files(
        spark, small_dir, output=str(tmp_path)
    ).toPandas()
    test_preds, candidate_preds = (
        result[result.pair_set == name] for name in ("test", "candidate")
    )
    examples = run_reference_sql(small_dir, "feature_selection_from_files").query(
        "label in (0, 1)"
    )
    splits = run_reference_sql(str(tmp_path), "split_pairs").drop_duplicates()
    held_out = examples.merge(splits).query("not training")
    assert sorted(zip(test_preds.src, test_preds.dst)) == sorted(
        zip(held_out.src, held_out.dst)
    )
    assert compute_roc_auc(test_preds.score, test_preds.label) >= 0.75

    candidates = run_reference_sql(small_dir, "load_candidate_pairs").drop_duplicates()
    complete = run_reference_sql(str(tmp_path), "candidate_features").dropna()
    scored = candidate_preds[candidate_preds.scorable]
    assert sorted(zip(candidate_preds.src, candidate_preds.dst)) == sorted(
        zip(candidates.src, candidates.dst)
    )
    assert set(zip(scored.src, scored.dst)) == set(zip(complete.src, complete.dst))
    assert (
        candidate_preds.scorable == candidate_preds.score.notna()
    ).all() and candidate_preds.label.isna().all()
    expected_outputs = {
        "model",
        "metrics",
        "input_rows",
        "candidate_predictions",
        "quarantine",
    }
    assert expected_outputs <= {path.name for path in tmp_path.iterdir()}


def test_readers_warn_on_malformed_lines_or_raise_in_strict_mode(
    spark, awkward_dir, caplog
):
    assert not ingest.read_labeled_pairs(spark, awkward_dir).isEmpty()
    assert "skipping every malformed line" in caplog.text
    with pytest.raises(text_files.MalformedLineError):
        ingest.read_labeled_pairs(spark, awkward_dir, strict=True)


def test_invalid_arguments_are_rejected_before_writing_output(
    spark, inputs, tmp_path, capsys
):
    command = "select_features_from_files"
    output = tmp_path / "out"
    assert cli.main([command, *inputs, str(output), "--training-fraction", "70"]) == 2
    assert cli.main([command, *inputs[:2], f"{tmp_path}/missing.txt", str(output)]) == 2
    assert cli.main([command, *inputs, str(output), "--keep", "11"]) == 2
    assert (
        cli.main(["predict_from_files", *inputs, str(output), "--model", "magic"]) == 2
    )
    with pytest.raises(SystemExit):
        cli.main([command, *inputs])
    errors = capsys.readouterr().err
    assert (
        "between 0 and 1" in errors
        and "missing.txt" in errors
        and "required: output" in errors
    )
    assert not output.exists()


def test_train_test_output_is_partitioned_by_split(spark, small_dir, tmp_path):
    df = features.train_test_split(
        spark, small_dir, output=str(tmp_path), training_fraction=0.2, seed=1
    )
    train_df = spark.read.parquet(f"{tmp_path}/link_features/split_name=train")
    assert rows_of(train_df) == rows_of(
        df.where("split_name = 'train'").drop("split_name")
    )
    assert train_df.count() / df.count() == pytest.approx(0.2, abs=0.04)


def test_selects_multiple_features(spark, awkward_dir, tmp_path):
    df = analysis.selected_link_features(
        spark, awkward_dir, output=str(tmp_path), keep=3
    )
    slots = sorted(
        run_reference_sql(awkward_dir, "chi_square_scores")
        .query("feature_rank <= 3")
        .slot
    )
    vectors = pd.read_parquet(tmp_path / "vectors")
    counts_by_slot = dict(df.groupBy("selected_slot").count().collect())
    assert counts_by_slot == dict.fromkeys(slots, len(vectors))
    assert (
        np.stack(vectors.selected_features) == np.stack(vectors.features)[:, slots]
    ).all()
    quarantined = pd.read_parquet(tmp_path / "quarantine" / "incomplete_features")
    assert len(vectors) + len(quarantined) == len(
        run_reference_sql(awkward_dir, "link_features")
    )
