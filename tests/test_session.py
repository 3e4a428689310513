"""Test the shared scratch directory, concurrent jobs and session isolation."""

from types import SimpleNamespace

import pytest

from tiffin.session import run_concurrently, shared_folder, with_shuffle_partitions


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert shared_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_job_failure_skips_only_dependent_jobs(spark):
    finished = []
    jobs = {
        "parent": lambda: 1 / 0,
        "child": lambda: finished.append("child"),
        "other": lambda: finished.append("other"),
        "last": lambda: finished.append("last"),
    }
    with pytest.raises(ExceptionGroup, match="parent, child") as exc_info:
        run_concurrently(spark, jobs, needs={"child": ["parent"], "last": ["other"]})
    assert finished == ["other", "last"]
    assert [type(error) for error in exc_info.value.exceptions] == [ZeroDivisionError]


def test_with_shuffle_partitions_does_not_modify_original_session(spark, wide_spark):
    new_session = with_shuffle_partitions(wide_spark, 3)
    assert new_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    counts = [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (new_session, wide_spark, spark)
    ]
    assert counts == ["3", "8", "8"]
