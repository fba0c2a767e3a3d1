from citeweave.runtime.workspace import (
    SHUFFLE_CLEANUP_CONF,
    freeing_shuffles,
    materialize,
)
from tests.support import session_settings, get_shuffle_file_sizes


def test_shuffle_files_are_removed_after_materialization(spark):
    files_before = get_shuffle_file_sizes(spark)
    with freeing_shuffles(spark):
        materialized_df = materialize(spark.range(10_000).repartition("id"))
    assert len(materialized_df.collect()) == 10_000
    assert get_shuffle_file_sizes(spark).keys() <= files_before.keys()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


def test_shuffle_cleanup_does_not_override_session_config(spark):
    with session_settings(spark, {SHUFFLE_CLEANUP_CONF: "false"}), freeing_shuffles(
        spark
    ):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
