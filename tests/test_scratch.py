"""Tests that intermediate results are written only to the shared scratch directory."""

from unittest import mock

import pytest

from lotline.parallel import run_concurrently
from lotline.scratch import new_scratch_path, get_app_scratch_dir, spool


def make_session_without_checkpoint_dir(master, conf_value):
    spark = mock.Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = conf_value
    return spark


def test_uses_configured_checkpoint_dir():
    spark = make_session_without_checkpoint_dir("yarn", "hdfs:///shared")
    get_app_scratch_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_app_scratch_dir(make_session_without_checkpoint_dir(master, None))


def test_scratch_tables_are_written_to_shared_dir(spark):
    spooled_df, row_count = spool(spark.range(5))
    assert row_count == spooled_df.count() == 5
    app_dir_name = get_app_scratch_dir(spark).rpartition("/")[2]
    assert all(app_dir_name in path for path in spooled_df.inputFiles())
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    assert run_concurrently(spark, lambda: 1, lambda: spark.range(2).count()) == [1, 2]
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
