from unittest import mock

import pytest

from keyloom.session import run_concurrently, materialize, shared_folder


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = materialize(spark.range(0, 3, 1, 1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    def get_job_group():
        return spark.sparkContext.getLocalProperty("spark.jobGroup.id")

    spark.sparkContext.setJobGroup("mine", "a test")
    assert run_concurrently(spark, [spark.range(5).count, get_job_group]) == [5, "mine"]
