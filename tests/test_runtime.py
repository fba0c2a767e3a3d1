import tempfile
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from citeweave.runtime import settings, sizes, workspace
from citeweave.runtime.concurrency import run_concurrently
from tests.support import session_settings


def make_mock_session(master, conf):
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return Mock(conf=conf, sparkContext=context)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_cluster_requires_configured_checkpoint_dir():
    session = make_mock_session(
        "yarn", {workspace.CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    )
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_not_called()
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_CONF):
        workspace.get_checkpoint_dir(make_mock_session("yarn", {}))


def test_local_mode_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = make_mock_session("local[2]", {})
    workspace.get_checkpoint_dir(session)
    (checkpoint_dir,) = tmp_path.iterdir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(str(checkpoint_dir))


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    def write_table():
        return get_first_input_file(workspace.materialize(spark.range(3)))

    unscoped_path = write_table()
    with workspace.scratch_scope(spark):
        scoped_paths = [write_table(), *run_concurrently(spark, [write_table])]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(
        urlparse(workspace.get_checkpoint_dir(spark)).path
    )


def test_materialize_truncates_lineage(spark, tmp_path):
    source = tmp_path / "lines.txt"
    source.write_text("a\nb\n")
    materialized_df = workspace.materialize(spark.read.text(str(source)))
    source.write_text("")
    assert (
        sorted(materialized_df.collect()) == [("a",), ("b",)]
        and not materialized_df.is_cached
    )


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = workspace.IterationState()
    first_df = state.store(spark.range(3))
    first_path = get_first_input_file(first_df)
    second_df = state.store(first_df.selectExpr("id + 1 AS id"))
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)] and not first_path.exists()


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, lambda: 1]) == [5, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_only_small_tables_are_repartitioned(spark):
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(10**9)
    assert (
        sizes.repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert sizes.repartition_if_small(large_df) is large_df


def test_recommended_settings_do_not_override_user_config(spark):
    session = spark.newSession()
    *other_keys, user_key = settings.RECOMMENDED_SETTINGS
    session.conf.set(user_key, "false")
    settings.apply_recommended_settings(session)
    assert session.conf.get(user_key) == "false"
    assert all(
        session.conf.get(key) == settings.RECOMMENDED_SETTINGS[key]
        for key in other_keys
    )


def test_limits_must_be_positive(spark):
    with session_settings(spark, {settings.CHUNK_SIZE_CONF: "0"}), pytest.raises(
        ValueError
    ):
        settings.get_chunk_size(spark)
